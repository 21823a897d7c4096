"""What a sync may never do: act on half-read pages, lose history, or send rows the API can't take.

All items, codes and API pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keysync.jobs.payloads import payload_supplier, send_material_changes
from keysync.operators.payload import batch_payloads
from keysync.operators.plan import VOTE, conflicts
from keysync.operators.prepare import salted_join
from keysync.plans.entities import BY_NAME, CL, GE, MAT, MO, MOD, PS, SUP
from keysync.plans.pipeline import Day, continued, plan_all, planned_alike, read_version, run_pass, successive_runs, write_versions
from keysync.plans.reconcile import reconcile
from keysync.plans.sync import apply_left, outbound, rejected
from keysync.session import work_dir
from keysync.sources.paged import LANDING_SCHEMA, positions_to_ask, resume_ingest
from keysync.sources.pages import complete_collections, page_positions
from keysync.sources.snapshot import STATE_SCHEMA, StateStore
from keysync.sources.tables import Catalog
from rows import diff

DAY = dt.datetime(2026, 7, 1)
LOOKUP_COLUMNS = (
    "table_name string, code string, description string, parent_code string, ext_code string, enabled int, modified_at timestamp_ntz"
)


def page(entity: str, skip: int, records: list[dict] | None, fetch: int = 0) -> tuple:
    body = json.dumps(records) if records is not None else '{"error": "no"}'
    return (fetch or skip + 1, entity, skip, 200 if records is not None else 500, DAY, body)


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), "fetch_id long, entity string, skip long, http_status int, fetched_at timestamp_ntz, body string")


def codes(*names: str, table: str = "Brand") -> list[tuple]:
    return [(table, n, f"name {n}", None, None, 1, DAY) for n in names]


def records(names) -> list[dict]:
    return [{"code": n, "description": f"name {n}"} for n in names]


def seen(entity: str, names) -> list[tuple]:
    return [(1, entity, n.lower(), f"name {n}", f"name {n}", None, DAY) for n in names]


def catalog_of(spark, sf0001, erp, api, **tables) -> Catalog:
    catalog = Catalog(spark, sf0001).replaced("erp_lookup", spark.createDataFrame(erp, LOOKUP_COLUMNS)).replaced("plm_page", api)
    for name, table in tables.items():
        catalog = catalog.replaced(name, table)
    return catalog


def test_one_failed_page_among_thirty_deletes_nothing(spark, sf0001, tmp_path):
    names = [f"C{k:05d}" for k in range(29_500)]
    api = [page("CL", s, None if s == 7000 else records(names[s : s + 1000])) for s in range(0, 30_000, 1000)]
    catalog = catalog_of(spark, sf0001, codes(*names[6990:8010]), pages(spark, *api))
    prev = spark.createDataFrame(seen("CL", names[6990:8010]), STATE_SCHEMA)
    store = StateStore(spark, str(tmp_path / "state"))
    result = run_pass(catalog, [CL], str(tmp_path / "run"), store, DAY, prev=prev)
    assert "CL" in result.blocked and not result.tables
    assert store.previous().count() == 1020


def test_history_survives_three_passes(spark, sf0001, tmp_path):
    brands, genders = [f"B{k}" for k in range(40)], ["M", "F", "U"]
    erp = codes(*brands) + codes(*genders, table="Gender")
    store = StateStore(spark, str(tmp_path / "state"))
    whole = pages(spark, page("CL", 0, records(brands)), page("GE", 0, records(genders)))
    nothing = spark.createDataFrame([], STATE_SCHEMA)
    # The first run has nothing to compare with: it saves what it sees.
    first = run_pass(catalog_of(spark, sf0001, erp, whole), [CL, GE], str(tmp_path / "1"), store, DAY, prev=nothing)
    assert set(first.blocked) == {"CL", "GE"} and not first.tables
    # The second run can't read the genders, whose history stays.
    broken = pages(spark, page("CL", 0, records(brands[1:])), page("GE", 0, None))
    second = run_pass(catalog_of(spark, sf0001, erp, broken), [CL, GE], str(tmp_path / "2"), store, DAY)
    assert set(second.blocked) == {"GE"}
    assert store.previous(["GE"]).count() == 3
    # A brand that the API lost has left the ERP; in the third run only the genders are synced.
    left = read_version(spark, second.tables["erp_lookup"])
    assert {r["code"] for r in left.filter("table_name = 'Brand'").collect()} == set(brands[1:])
    lost = pages(spark, page("CL", 0, records(brands[1:])), page("GE", 0, records(genders[:2] + ["X"])))
    third = run_pass(catalog_of(spark, sf0001, erp, lost).replaced("erp_lookup", left), [GE], str(tmp_path / "3"), store, DAY)
    actions = {r["key"]: r["action"] for r in third.plans["GE"].collect()}
    assert actions == {"m": "none", "f": "none", "u": "delete_left", "x": "insert_left"}
    assert store.previous(["CL"]).count() == 40


def test_refused_sends_are_tried_again(spark, sf0001, tmp_path):
    class Refusing:
        """A transport whose API answers every batch with an error."""

        def send(self, entity: str, batch: str, method: str, body: str) -> int:
            return 500

    names = [f"B{k}" for k in range(30)]
    erp = codes(*names[1:]) + [("Brand", "B0", "a new name", None, None, 1, DAY)]
    catalog = catalog_of(spark, sf0001, erp, pages(spark, page("CL", 0, records(names))))
    store = StateStore(spark, str(tmp_path / "state"))
    prev = spark.createDataFrame(seen("CL", names), STATE_SCHEMA)
    result = run_pass(catalog, [CL], str(tmp_path / "1"), store, DAY, transport=Refusing(), prev=prev)
    assert result.failed == ["CL"]
    again = run_pass(catalog, [CL], str(tmp_path / "2"), store, DAY)
    assert [r["key"] for r in again.plans["CL"].filter("action = 'update_right'").collect()] == ["b0"]


def test_ledger_can_be_read_back(spark, sf0001, tmp_path):
    names = [f"B{k}" for k in range(30)]
    catalog = catalog_of(spark, sf0001, codes(*names[1:]), pages(spark, page("CL", 0, records(names))))
    prev = spark.createDataFrame(seen("CL", names), STATE_SCHEMA)
    ledger = spark.createDataFrame(
        [(7, "CL", "gone", "x", DAY), (8, "CL", "B5", None, DAY), (9, "SUP", "unread", "y", DAY)],
        "ledger_id long, entity string, code string, description string, added_at timestamp_ntz",
    )
    for turn in ("1", "2"):
        result = run_pass(catalog, [CL], str(tmp_path / turn), StateStore(spark, str(tmp_path / turn / "s")), DAY, prev=prev, ledger=ledger)
        ledger = spark.read.parquet(result.tables["ledger"])
    found = {(r["entity"], r["code"]): r["description"] for r in ledger.collect()}
    assert found == {("CL", "B5"): "No description", ("SUP", "unread"): "y", ("CL", "B0"): "name B0"}
    assert ledger.select("ledger_id").distinct().count() == 3


ITEM = {"item_no": "A1", "description": "steel bolt", "base_uom": "PCS", "item_category": "HW", "brand_code": "BR", "purch_uom": "KGM",
        "description_2": None, "no_2": "v-1", "read_seq": 1}


def items(spark, sf0001, *rows: dict):
    schema = Catalog(spark, sf0001).erp_item.schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_sent_rows_have_the_profile_of_their_route(spark, sf0001):
    erp = items(
        spark, sf0001, ITEM, ITEM | {"item_no": "A2", "base_uom": ""},
        ITEM | {"item_no": "P 1", "item_category": "KP", "product_group": "07", "brand_code": "Name (NB)", "ext_item_id": 12},
        ITEM | {"item_no": "P2", "item_category": "PF", "description": None},
    )
    vendors = spark.createDataFrame([("V1", b"Caf\xe9", "IT", 0, DAY)], Catalog(spark, sf0001).erp_vendor.schema)
    lists = [("Template Header", "T1", "", None, "x9", 0, DAY)]
    catalog = catalog_of(spark, sf0001, lists, pages(spark), erp_item=erp, erp_vendor=vendors)
    nothing = spark.createDataFrame([], STATE_SCHEMA)
    sent = {}
    for spec in (MAT, MOD, SUP, MO):
        planned = reconcile(spec, catalog, prev=nothing)
        sent[spec.name] = [json.loads(r["payload"]) for r in outbound(spec, planned).collect()]
        if spec is MAT:
            assert [r["key"] for r in rejected(spec, planned).collect()] == ["a2"]
    assert sent["MAT"] == [{"code": "A1", "description": "steel bolt", "uom": "PC", "brand": "BR", "category": "HW", "description2": "", "purchaseuom": "KG"}]
    assert sent["MOD"] == [{"code": "P§1", "description": "steel bolt", "code2": "v-1", "uom": "PCS", "category": "KP", "subcategory": "107",
                            "brand": "NB", "family": "", "season": "", "prstatus": "", "ext_id": "12"}]
    assert sent["SUP"] == [{"code": "V1", "description": "Café"}]
    assert len(sent["MO"]) == 1 and sent["MO"][0] | {"dropped": None} == {
        "tblcode": "MO", "code": "T1", "description": "T1", "dropped": None, "attrc02": "x9"}
    assert sent["MO"][0]["dropped"] is not None


def test_model_sync_writes_what_the_columns_can_hold(spark, sf0001):
    erp = items(spark, sf0001, ITEM, ITEM | {"item_no": "P1", "item_category": "PF", "ext_item_id": 5, "read_seq": 2})
    record = {"code": "P1", "description": "steel bolt", "code2": "v-1", "uom": "PCS", "category": "PF", "brand": "BR"}
    new = record | {"code": "P§9", "ext_id": 7, "family": "C24-1", "prstatus": "10 - Active"}
    api = pages(spark, page("MOD", 0, [record, record | {"code": "A1"}, new]))
    catalog = catalog_of(spark, sf0001, codes("x"), api, erp_item=erp)
    fields = [(f.name, "5" if f.name == "ext_id" else "", "5" if f.name == "ext_id" else "", True) for f in MOD.fields]
    prev = spark.createDataFrame([(1, "MOD", "p1", "steel bolt", "steel bolt", fields, DAY)], STATE_SCHEMA)
    planned = reconcile(MOD, catalog, prev=prev)
    after = {r["item_no"]: r for r in apply_left(MOD, planned, erp, erp).collect()}
    # A1 is a material's number already, so no model may take it.
    assert set(after) == {"A1", "P1", "P 9"}
    assert after["P1"]["ext_item_id"] is None and after["A1"]["item_category"] == "HW"
    assert (after["P 9"]["collection"], after["P 9"]["item_status"]) == ("241", "10")


def test_a_named_vendor_is_sent_beside_a_nameless_one(spark, sf0001, tmp_path):
    vendors = [("ZQ1", b"Acme", DAY), ("zq1", None, DAY + dt.timedelta(1)), ("Q2", b" ", DAY)]
    spark.createDataFrame(vendors, "vendor_no string, name binary, modified_at timestamp_ntz").write.parquet(f"{tmp_path}/erp_vendor.parquet")
    for name in ("plm_page", "sync_state", "sync_run"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in payload_supplier(spark, str(tmp_path)).collect()] == [("ZQ1", "Acme")]


def test_a_new_number_goes_to_one_entity_only(spark, sf0001, tmp_path):
    erp = items(spark, sf0001, ITEM, ITEM | {"item_no": "P1", "item_category": "PF", "read_seq": 2})
    known = [{"code": c, "description": "steel bolt", "category": "HW"} for c in ("A1", "P1")]
    new = {"code": "N1", "description": "new", "category": "HW"}
    api = pages(spark, page("MAT", 0, [known[0], new]), page("MOD", 0, [known[1], new | {"category": "PF"}]))
    catalog = catalog_of(spark, sf0001, codes("x"), api, erp_item=erp)
    plans = {s.name: reconcile(s, catalog, prev=spark.createDataFrame([], STATE_SCHEMA)) for s in (MAT, MOD)}
    assert all(p.filter("action = 'insert_left'").count() == 1 for p in plans.values())
    path = write_versions(catalog, [MAT, MOD], plans, str(tmp_path / "erp"))["erp_item"]
    rows = read_version(spark, path).filter("item_no = 'N1'").collect()
    assert [r["item_category"] for r in rows] == ["HW"]


def test_code_lists_planned_together_are_planned_as_alone(spark, sf001, tmp_path):
    catalog = Catalog(spark, sf001)
    specs = [s for s in BY_NAME.values() if s.kind == "lookup"]
    assert max(map(len, planned_alike(specs))) > 10
    counts: dict[str, dict] = {}
    plans = plan_all(catalog, specs, str(tmp_path / "all"), metrics=counts)
    for spec in (MO, PS, GE, BY_NAME["TM"], BY_NAME["NM"]):
        columns = ["entity", "key", "status", "action", "reason", "fields", "votes", "l.description", "r.code"]
        alone = reconcile(spec, catalog).select(*columns).collect()
        assert diff(plans[spec.name].select(*columns).collect(), alone) == ""
        assert counts[spec.name]["keys"] == len(alone)
        assert counts[spec.name]["left_keys"] == sum(r["status"] != "right_only" for r in alone)


def test_product_groups_lose_only_the_prefix_of_their_category(spark, sf0001):
    groups = [("Product Group", "10", "ten", "PF", None, 1, DAY)]
    api = pages(spark, page("PS", 0, [{"code": c, "description": c, "attrc01": cat} for c, cat in (("11", "PF"), ("105", "KP"), ("306", "SL_K"))]))
    catalog = catalog_of(spark, sf0001, groups, api)
    planned = reconcile(PS, catalog, prev=spark.createDataFrame([], STATE_SCHEMA))
    after = apply_left(PS, planned, catalog.erp_lookup).collect()
    assert sorted((r["code"], r["parent_code"]) for r in after) == [("05", "KP"), ("06", "SL_K"), ("10", "PF"), ("11", "PF")]


def test_a_collection_is_whole_from_its_first_page_to_a_short_one(spark):
    full = records([f"{k}" for k in range(1000)])
    api = pages(
        spark, page("A", 0, full), page("A", 1000, []), page("B", 1000, []), page("C", 0, full), page("D", 0, None),
        page("E", 0, None), page("E", 0, [], 9), page("F", 0, full), page("F", 1000, None), page("F", 2000, []),
    )
    assert {r["entity"] for r in complete_collections(page_positions(api)).collect()} == {"A", "E"}


def test_resuming_reads_to_the_end(spark, tmp_path):
    names = [f"{k}" for k in range(47)]
    (tmp_path / "api" / "CL").mkdir(parents=True)
    for skip in range(0, 50, 10):
        (tmp_path / "api" / "CL" / f"{skip}.json").write_text(json.dumps(records(names[skip : skip + 10])))
    landed = [(1, "CL", 0, 200, DAY, json.dumps(records(names[:10])), 10)]
    path = str(tmp_path / "landed")
    spark.createDataFrame(landed, LANDING_SCHEMA).write.parquet(path)
    made = resume_ingest(spark, path, "keysync.sources.paged:FolderPages", str(tmp_path / "api"), limit=10)
    assert {10, 20, 30, 40} <= {r["skip"] for r in made.collect()}
    assert spark.read.parquet(path).agg(F.sum("records")).first()[0] == 47
    assert resume_ingest(spark, path, "keysync.sources.paged:FolderPages", str(tmp_path / "api"), limit=10).count() == 0


def test_resuming_reads_past_failed_pages(spark, tmp_path):
    names = [f"{k}" for k in range(47)]
    (tmp_path / "api" / "CL").mkdir(parents=True)
    for skip in range(0, 50, 10):
        # The cut-off replies of two pages in a row are made up for the test.
        reply = json.dumps(records(names[skip : skip + 10]))
        (tmp_path / "api" / "CL" / f"{skip}.json").write_text(reply[:9] if skip in (10, 20) else reply)
    path = str(tmp_path / "landed")
    spark.createDataFrame([(1, "CL", 0, 200, DAY, json.dumps(records(names[:10])), 10)], LANDING_SCHEMA).write.parquet(path)
    resume_ingest(spark, path, "keysync.sources.paged:FolderPages", str(tmp_path / "api"), limit=10)
    landed = {r["skip"]: r["records"] for r in page_positions(spark.read.parquet(path)).collect()}
    assert {k: n for k, n in landed.items() if n != 0} == {0: 10, 10: None, 20: None, 30: 10, 40: 7}


def test_a_collection_without_any_landed_page_is_read(spark, tmp_path):
    path = str(tmp_path / "landed")
    spark.createDataFrame([], LANDING_SCHEMA).write.parquet(path)
    wanted = positions_to_ask(spark.read.parquet(path), 10, 2, spark.createDataFrame([("CL",)], "entity string"))
    assert {(r["entity"], r["skip"]) for r in wanted.collect()} == {("CL", 0), ("CL", 10)}


def test_runs_continue_from_the_last_ones_tables(spark, sf0001, tmp_path):
    brands = [f"B{k}" for k in range(30)]
    catalog = catalog_of(
        spark, sf0001, codes(*brands), pages(spark, page("CL", 0, records(brands))),
        tombstone=spark.createDataFrame([], "ledger_id long, entity string, code string, description string, added_at timestamp_ntz"),
    )
    days = [
        Day(DAY),
        Day(DAY, {"plm_page": lambda _: pages(spark, page("CL", 0, records([*brands[1:], "NEW"])))}),
        Day(DAY, {"erp_lookup": lambda t: t.filter("code <> 'B5'"), "plm_page": lambda _: pages(spark, page("CL", 0, records([*brands[1:], "NEW"])))}),
    ]
    store = StateStore(spark, str(tmp_path / "state"))
    counts = successive_runs(catalog, [CL], str(tmp_path / "runs"), store, days).collect()
    assert {(r["day"], r["action"], r["keys"]) for r in counts} == {
        (1, "none", 30), (2, "none", 29), (2, "delete_left", 1), (2, "insert_left", 1), (3, "none", 29), (3, "tombstone", 1),
    }
    left = continued(catalog, store)
    assert {r["code"] for r in left.erp_lookup.filter("table_name = 'Brand'").collect()} == {*brands[1:], "NEW"} - {"B5"}
    assert [r["code"] for r in left.tombstone.collect()] == ["B5"]


def test_an_interrupted_commit_does_not_block_the_next(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "state"))
    rows = spark.createDataFrame(seen("CL", ["A"]), STATE_SCHEMA)
    # A run that wrote its state but ended before it was recorded.
    store.saved.save(rows, 1)
    assert store.previous().isEmpty() and store.tables() == {}
    store.commit(rows, store.next_run_id())
    assert [r["run_id"] for r in store.previous().collect()] == [2]


def test_values_that_both_sides_changed(spark):
    # field, value before and now on each side, whether the sides differ now
    values = [
        ("description", "old", "old", "left", None, True, "left"),
        ("description2", "ß", "OLD", "SS", "NEW", True, "right"),
        ("uom", "A", None, "B", "C", True, "left"),
        ("brand", "A", "A", "B", "B", False, None),
        ("code2", "A", "A", "B", "C", True, "left"),
    ]
    planned = spark.createDataFrame([("a1", values), ("a2", None)], T.StructType().add("key", "string").add("votes", T.ArrayType(VOTE)))
    assert sorted(map(tuple, conflicts(planned).collect())) == [("a1", "code2", "B", "C"), ("a1", "description", "left", "")]


def test_refused_materials_are_kept_for_retry(spark, sf0001, tmp_path):
    class Refusing:
        """A transport whose API answers every batch with an error."""

        def send(self, entity: str, batch: str, method: str, body: str) -> int:
            return 500

    sent = send_material_changes(spark, sf0001, Refusing())
    assert not sent.isEmpty() and sent.filter("sent").isEmpty()
    kept = glob.glob(f"{work_dir(spark)}/send-materials-*/retry")
    assert spark.read.parquet(max(kept, key=os.path.getmtime)).count() == sent.count()


@pytest.mark.parametrize("hot", [[], ["h"]])
def test_rows_without_a_key_are_spread_and_kept(spark, hot):
    facts = spark.createDataFrame([(k, None if k % 2 else "h") for k in range(100)] + [(200, "c")], "id long, k string")
    dim = spark.createDataFrame([("h", 1), ("z", 2)], "d string, v int")
    found = salted_join(facts, dim, "k", "d", "left", hot)
    plain = facts.join(dim, F.col("k") == F.col("d"), "left")
    assert diff(found.select("id", "k", "v").collect(), plain.select("id", "k", "v").collect()) == ""


def test_left_over_payloads_fill_whole_batches(spark):
    rows = spark.createDataFrame([(e, k) for e, n in (("A", 257), ("B", 100), ("C", 1)) for k in range(n)], "entity string, k long")
    packed = batch_payloads(rows, "entity", F.struct("k"), size=20, buckets=16).collect()
    for entity, n in (("A", 257), ("B", 100), ("C", 1)):
        sizes = sorted(r["batch_rows"] for r in packed if r["entity"] == entity)
        assert sum(sizes) == n and len(sizes) == -(-n // 20) and all(s == 20 for s in sizes[1:])


def test_every_entity_names_its_delete_limit():
    assert all(0 < spec.max_delete_share <= 0.25 for spec in BY_NAME.values())
