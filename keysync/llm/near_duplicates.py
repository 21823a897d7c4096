"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its distinct word shingles. Every shingle deals out
one random permutation of the signature's slots, so that its values in the
slots are correlated: a slot keeps the smallest value seen, and a document is
done as soon as no later draw can be smaller. Bands of the signature find
candidates, union-find joins them to groups, and within each group the full
shingle sets decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keysync.llm.store import connected_components, stored, whole_groups
from keysync.llm.words import mix, runs_of, split_words

#: Slots of a signature; a slot's number fits a byte.
SLOTS = 256
#: Share of pairs just at the threshold that the bands may miss.
MISSED = 1e-4
#: Turns of a shuffle that are traced back pick by pick. Most sets are done by then, and only the others write out whole shuffles.
FEW_TURNS = 8
#: Groups are compared in blocks of about so many documents or shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 2048, 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_TURN = np.arange(1, SLOTS + 1, dtype=np.uint64) * _STEP


def band_rows(percent: int) -> int:
    """Slots in a band: as many as possible while pairs at the threshold are still found."""
    same = percent / 100
    rows = [r for r in range(1, 33) if (1 - same**r) ** (SLOTS // r) <= MISSED]
    return max(rows, default=1)


def shingle_sets(column: pa.Array, size: int, chunk: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of texts: (first text, hashes sorted within each text, where each text begins).

    ASCII letters are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    for low, _, words in split_words(column, lower=True, chunk=chunk):
        hashes, begin = runs_of(words.code, words.first, size)
        lengths = np.diff(words.first)
        short = np.flatnonzero((lengths > 0) & (lengths < size))
        if len(short):
            whole = np.zeros(len(short), dtype=np.uint64)
            for step in range(size - 1):
                has = lengths[short] > step
                at = words.first[short[has]] + step
                whole[has] = mix(whole[has] * _STEP + words.code[at] + np.uint64(step + 77))
            hashes = np.insert(hashes, begin[short], whole)
            counts = np.diff(begin)
            counts[short] = 1
            begin = np.concatenate([[0], np.cumsum(counts)])
        for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
            hashes[a:b].sort()
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[begin[:-1][np.diff(begin) > 0]] = True
        total = np.concatenate([[0], np.cumsum(new)])
        yield low, hashes[new], total[begin]


def signatures(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of each set: one row of SLOTS numbers."""
    n = len(begin) - 1
    lowest = np.full((n, SLOTS), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = lowest.reshape(-1)
    owner = np.repeat(np.arange(n), np.diff(begin))
    sets = np.flatnonzero(np.diff(begin))
    picks: list[np.ndarray] = []
    order = None
    for turn in range(SLOTS):
        if not len(hashes):
            break
        draw = mix(hashes + _TURN[turn])
        pick = (((draw & _LOW) * np.uint64(SLOTS - turn)) >> np.uint64(32)).astype(np.uint8) + np.uint8(turn)
        draw >>= np.uint64(32)
        draw |= np.uint64(turn << 32)
        if turn == FEW_TURNS:
            rows = np.arange(len(hashes))
            order = np.repeat(np.arange(SLOTS, dtype=np.uint8)[:, None], len(hashes), axis=1)
            for earlier, taken in enumerate(picks):
                order[taken, rows] = order[earlier]
        # One more step of a shuffle: the picked slot is used up, and this turn's takes its place.
        if order is None:
            slot = pick.copy()
            for earlier in range(turn - 1, -1, -1):
                slot[slot == picks[earlier]] = earlier
            picks.append(pick)
        else:
            slot = order[pick, rows]
            order[pick, rows] = order[turn]
        np.minimum.at(flat, owner * SLOTS + slot, draw)
        open_ = np.zeros(n, dtype=bool)
        sets = sets[lowest[sets].max(axis=1) >= np.uint64((turn + 1) << 32)]
        open_[sets] = True
        stay = open_[owner]
        if np.count_nonzero(stay) < 0.7 * len(stay):
            hashes, owner = hashes[stay], owner[stay]
            if order is None:
                picks = [taken[stay] for taken in picks]
            else:
                order, rows = order[:, stay], np.arange(len(hashes))
    return lowest


def _band_keys(lowest: np.ndarray, rows: int) -> np.ndarray:
    bands = SLOTS // rows
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(lowest), 1))
    for step in range(rows):
        keys = mix(keys * _STEP + lowest[:, step : step + bands * rows : rows])
    return keys.view(np.int64)


def _signer(size: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys_of_text = batch.column("doc_id"), batch.column("text_key")
            for low, hashes, begin in shingle_sets(batch.column("text"), size):
                counts = np.diff(begin)
                raw = hashes.tobytes()
                digest = [
                    blake2b(raw[8 * a : 8 * b], digest_size=16).digest() if b > a else None
                    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist())
                ]
                keys = _band_keys(signatures(hashes, begin), rows)
                keys = keys[counts > 0]
                ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, keys.shape[1], 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(low, len(counts)),
                        keys_of_text.slice(low, len(counts)),
                        pa.array(counts, pa.int64()),
                        pa.array(digest, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1))),
                    ],
                    ["doc_id", "text_key", "n_shingles", "digest", "bands"],
                )

    return sign


def shared_counts(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many hashes each pair of n sets has in common.

    Hashes of one set only drop out first. Those of few sets are counted pair
    by pair, those of many as products of 0/1 matrices, some columns at a time.
    """
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
    times = np.diff(np.append(start, len(hashes)))
    common = np.zeros((n, n), dtype=np.float32)
    few = max(2, n // 16)
    for f in np.unique(times[(times > 1) & (times <= few)]).tolist():
        at = start[times == f]
        one, two = np.triu_indices(f, 1)
        for low in range(0, len(at), part := max(1, 2_000_000 // len(one))):
            sets = np.sort(owner[at[low : low + part, None] + np.arange(f)], axis=1)
            common += np.bincount((sets[:, one] * n + sets[:, two]).reshape(-1), minlength=n * n).reshape(n, n)
    common += common.T
    many = np.flatnonzero(times > few)
    for low in range(0, len(many), 4096):
        part = many[low : low + 4096]
        column = np.repeat(np.arange(len(part)), times[part])
        at = np.repeat(start[part] - np.concatenate([[0], np.cumsum(times[part])[:-1]]), times[part])
        has = np.zeros((n, len(part)), dtype=np.float32)
        has[owner[at + np.arange(len(at))], column] = 1
        common += has @ has.T
    return common


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row it reaches."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label, len(linked)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by `meeting` and `digest`, each pair of them once, however often it comes."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        meeting, digest = batch.column("meeting"), batch.column("digest")
        again = pc.and_(pc.equal(meeting[1:], meeting[:-1]), pc.equal(digest[1:], digest[:-1]))
        new = pa.concat_arrays([pa.array([(meeting[0], digest[0]) != last]), pc.invert(again)])
        last = meeting[-1], digest[-1]
        yield batch.filter(new)


def _linker(size: int, percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(without_repeats(batches), 500):
            digest = table.column("digest").to_pylist()
            parts = list(shingle_sets(table.column("text"), size, 1 << 22))
            counts = np.concatenate([np.diff(begin) for _, _, begin in parts])
            hashes = np.concatenate([found for _, found, _ in parts])
            begin = np.concatenate([[0], np.cumsum(counts)])
            root: list[bytes] = []
            for low, high in zip(groups[:-1].tolist(), groups[1:].tolist()):
                own = counts[low:high]
                common = shared_counts(np.repeat(np.arange(high - low), own), hashes[begin[low] : begin[high]], high - low)
                # Counts are whole up to 2^24 in single precision, their multiples are not.
                common = common.astype(np.int64)
                linked = 100 * common >= percent * (own[:, None] + own[None, :] - common)
                root += [digest[low + k] for k in lowest_reachable(linked).tolist()]
            yield pa.RecordBatch.from_arrays(
                [table.column("digest").combine_chunks(), pa.array(root, pa.binary()), table.column("several").combine_chunks()],
                ["digest", "root", "several"],
            )

    return link


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` or more.

    docs: doc_id and text; other columns are ignored. Two documents are linked
    when 100 * |common shingles| >= percent * |all their shingles|. Returns a
    row per document: doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links, itself included), kept (doc_id = component_id) and
    text_key (xxhash64 of the text, which with the doc_id names a row).

    Texts that are null or without words have no shingles and are linked with
    nothing. Rows are told apart by text: rows with one doc_id but different
    texts are separate documents, repeated rows are copies. A missing doc_id
    never names a group; a row without one has kept false, and a group without
    any has no component_id.
    """
    return duplicate_groups(docs, shingle_words, percent).drop("group")


def duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """What `near_duplicates` returns, with a number for each group, `group`, that doesn't need a doc_id.

    It is null for texts without words, which are in no group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    signed = stored(
        docs.mapInArrow(
            _signer(shingle_words, band_rows(percent)),
            "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>",
        )
    )
    # Copies have the same digest: one of them stands for all.
    sets = stored(
        signed.where("digest is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "n_shingles")).alias("of"),
            F.first("bands").alias("bands"),
        )
        .select("digest", "first_id", "of.doc_id", "of.text_key", "of.n_shingles", "bands")
    )
    bands = sets.select("digest", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.min("digest").alias("first"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(bands.join(crowded, "band").select("digest", "first"))
    links = stored(_links(docs, sets, candidates, shingle_words, percent))
    roots = links.where("not several").select("digest", "root")
    if not links.where("several").isEmpty():
        joined = connected_components(links.where("several").select("digest", "root"))
        roots = roots.union(joined.select("node", "root"))
    named = sets.join(roots, "digest", "left").select("digest", "first_id", F.coalesce("root", "digest").alias("root"))
    ids = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (
        signed.join(named.join(ids, "root").select("digest", "component_id", F.xxhash64("root").alias("group")), "digest", "left")
        .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"),
            "text_key",
            "group",
        )
    )


def _links(docs: DataFrame, sets: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare all documents of each candidate group: (digest, root, several).

    A group too large for one task is dealt into blocks, and every two blocks
    meet in a task; `several` marks its rows, whose roots are still to be joined.
    """
    members = sets.join(
        candidates.union(candidates.select("root", "root").distinct()).toDF("digest", "candidate"), "digest"
    ).select("digest", "doc_id", "text_key", "n_shingles", "candidate")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    members = members.join(members.groupBy("candidate").agg(blocks.alias("blocks")), "candidate").select(
        F.col("doc_id").alias("member_id"),
        "text_key",
        "digest",
        (F.col("blocks") > 1).alias("several"),
        F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.xxhash64("candidate", F.least(own, other), F.greatest(own, other)),
        ).alias("meetings"),
    )
    return (
        docs.join(members, (docs["doc_id"].eqNullSafe(members["member_id"])) & (docs["text_key"] == members["text_key"]))
        .select(F.explode("meetings").alias("meeting"), "digest", "several", "text")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "digest")
        .mapInArrow(_linker(size, percent), "digest binary, root binary, several boolean")
    )
