"""The paged JSON source and the resumable ingest, over a folder of saved replies built here."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from keysync.sources.paged import read_collection, resume_ingest
from keysync.sources.pages import counted, page_positions, page_records, usable_pages

TRANSPORT = "keysync.sources.paged:FolderPages"


def save(root, entity, skip, body):
    os.makedirs(os.path.join(root, entity), exist_ok=True)
    with open(os.path.join(root, entity, f"{skip}.json"), "w", encoding="utf-8") as fh:
        fh.write(body)


def land(spark, fetches):
    """Every evaluation of the source fetches again, so the fetches are landed once and read back."""
    path = os.path.join(tempfile.mkdtemp(prefix="landed-"), "pages")
    fetches.write.parquet(path)
    return spark.read.parquet(path)


def collection(n):
    return [{"code": f"C{i:04d}", "description": f"item {i}"} for i in range(n)]


def test_reads_every_page_until_a_short_one(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    recs = collection(2500)
    for skip in (0, 1000, 2000):
        save(root, "UM", skip, json.dumps(recs[skip:skip + 1000]))
    landed = land(spark, read_collection(spark, "UM", TRANSPORT, root, partitions=2))
    # Strided partitions may fetch one empty page past the end.
    assert sorted(r["skip"] for r in landed.collect())[:3] == [0, 1000, 2000]
    codes = [r["code"] for r in page_records(landed, "UM").orderBy("ordinal").collect()]
    assert codes == [r["code"] for r in recs]


def test_full_collection_ends_with_an_empty_page(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    save(root, "UM", 0, json.dumps(collection(1000)))
    save(root, "UM", 1000, "[]")
    landed = land(spark, read_collection(spark, "UM", TRANSPORT, root, partitions=1))
    assert sorted(r["skip"] for r in landed.collect()) == [0, 1000]
    assert page_records(landed, "UM").count() == 1000


def test_resume_fetches_only_what_is_missing(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    recs = collection(2100)
    save(root, "UM", 0, json.dumps(recs[:1000]))
    # A cut-off reply stands for a failed fetch (made up for the test).
    save(root, "UM", 1000, json.dumps(recs[1000:2000])[:50])
    landing = os.path.join(tempfile.mkdtemp(prefix="landing-"), "pages")
    read_collection(spark, "UM", TRANSPORT, root, partitions=1).write.parquet(landing)
    # The API recovers: page 1000 is whole again and page 2000 exists.
    save(root, "UM", 1000, json.dumps(recs[1000:2000]))
    save(root, "UM", 2000, json.dumps(recs[2000:]))
    # One call reads to the end; nothing that landed is asked for again.
    made = {r["skip"]: r["records"] for r in resume_ingest(spark, landing, TRANSPORT, root).collect()}
    assert {k: n for k, n in made.items() if n} == {1000: 1000, 2000: 100}
    assert resume_ingest(spark, landing, TRANSPORT, root).count() == 0
    all_pages = spark.read.parquet(landing)
    assert page_records(all_pages, "UM").select(F.count("*")).first()[0] == 2100


def test_stored_record_counts_spare_the_bodies(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    recs = collection(1500)
    save(root, "UM", 0, json.dumps(recs[:1000]))
    save(root, "UM", 1000, json.dumps(recs[1000:]))
    landed = land(spark, read_collection(spark, "UM", TRANSPORT, root, partitions=1))
    assert "records" in landed.columns
    walked = page_positions(landed.drop("records")).collect()
    stored = page_positions(landed)
    assert sorted(stored.collect()) == sorted(walked)
    assert sorted(r["records"] for r in stored.collect()) == [500, 1000]
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan


def test_resume_keeps_the_schema_of_an_older_landing_table(spark):
    root = tempfile.mkdtemp(prefix="pages-")
    recs = collection(1200)
    save(root, "UM", 0, json.dumps(recs[:1000]))
    # A cut-off reply stands for a failed fetch (made up for the test).
    save(root, "UM", 1000, json.dumps(recs[1000:])[:50])
    landing = os.path.join(tempfile.mkdtemp(prefix="landing-"), "pages")
    read_collection(spark, "UM", TRANSPORT, root, partitions=1).drop("records").write.parquet(landing)
    save(root, "UM", 1000, json.dumps(recs[1000:]))
    new = resume_ingest(spark, landing, TRANSPORT, root)
    assert "records" not in new.columns
    all_pages = spark.read.parquet(landing)
    assert "records" not in all_pages.columns
    assert page_records(all_pages, "UM").count() == 1200


def test_bodies_stay_where_they_lie(spark, tmp_path):
    # Made-up pages, over more files than there are cores.
    rows = spark.range(64).selectExpr("'CL' entity", "id * 1000 skip", "id fetch_id", "200 http_status", "now() fetched_at", "'[]' body")
    rows.repartition(64).write.parquet(f"{tmp_path}/pages")
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes")
    before = {name: spark.conf.get(name) for name in names}
    try:
        # As for tables whose size Spark can only guess before it has read them.
        for name, value in zip(names, ("-1", "1", "2000")):
            spark.conf.set(name, value)
        used = usable_pages(spark.read.parquet(f"{tmp_path}/pages"))
        plan = used._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and used.count() == 64
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_counted_pages_are_chosen_without_their_bodies(spark, tmp_path):
    # Made-up fetches: a good one, a later one that failed, one that isn't an array, and one without records.
    rows = [("CL", 0, 1, 200, '[{"code": "a"}]'), ("CL", 0, 2, 500, "[]"), ("CL", 1000, 3, 200, "{"), ("CL", 2000, 4, 200, "[]")]
    pages = spark.createDataFrame(rows, "entity string, skip long, fetch_id long, http_status int, body string").selectExpr("*", "now() fetched_at")
    stored = counted(pages, f"{tmp_path}/pages")
    chosen = page_positions(stored)
    assert "body" not in chosen._jdf.queryExecution().executedPlan().toString()
    kept = ("entity", "skip", "fetch_id", "usable", "records", "fetches")
    assert sorted(map(tuple, chosen.select(*kept).collect())) == sorted(map(tuple, page_positions(pages).select(*kept).collect()))
    assert [r["code"] for r in page_records(stored, "CL").collect()] == ["a"]
