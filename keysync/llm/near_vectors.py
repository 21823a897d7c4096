"""Near-duplicate vectors, found through small-world graphs.

Each shard of the vectors is a layered graph: every layer holds about a
sixteenth of the nodes of the one below, and links each node to near ones in
different directions. A search walks down the layers and keeps a beam of the
best nodes so far. Of every two shards, the vectors of one search the other, many
at a time, and each pair found counts for both vectors. The beam widens until
searches for a sample of vectors and for made-up near copies, held against a full
scan, find nearly every link; a shard where the widest beam misses too many is
scanned. Searches whose beam is all links go on until it isn't, or by a scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keysync.llm.store import connected_components, stored
from keysync.llm.vectors import each_shard, meet_in_shards, usable_vectors

#: Vectors in a shard, about, and queries that search it in one task.
SHARD, TOGETHER = 32_768, 65_536
#: Links of a node; each layer above the lowest has one in so many nodes of the one below.
LINKS, THINNER = 16, 16
#: Beam when building and at first when searching, and the widest before a search becomes a scan.
BUILD_BEAM, FIRST_BEAM, WIDEST_BEAM = 48, 64, 512
#: Vectors with links whose searches are checked against a scan, as many as made-up near copies;
#: the most vectors scanned to find them; and the share of its links that a search must find on average.
AUDITED, SCANNED, RECALL = 128, 1024, 0.99
#: Searches that go on side by side.
SIDE_BY_SIDE = 512


def _diverse(near: np.ndarray, between: np.ndarray, count: int) -> np.ndarray:
    """Choose up to `count` of each node's candidates, best first, that are nearer to it than to one chosen before.

    near: similarity of each candidate, falling, minus infinity for none; between: that of candidates to each other.
    """
    chosen = np.zeros(near.shape, dtype=bool)
    closest = np.full(near.shape, -np.inf, dtype=np.float32)
    for k in range(near.shape[1]):
        take = (near[:, k] > closest[:, k]) & np.isfinite(near[:, k]) & (chosen.sum(axis=1) < count)
        chosen[:, k] = take
        closest[take] = np.maximum(closest[take], between[take, k])
    return chosen


class Graph:
    """A layered small-world graph over unit vectors."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        order = np.random.default_rng(11).permutation(len(points))
        sizes = [len(points)]
        while sizes[-1] > 2 * SIDE_BY_SIDE:
            sizes.append(sizes[-1] // THINNER)
        # A layer's nodes are the first ones in the order; the upper ones are linked first.
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            links = np.full((len(points), LINKS), -1, dtype=np.int32)
            self.layers.append(links)
            done = min(size, SIDE_BY_SIDE)
            self._insert(links, order[:0], order[:done])
            while done < size:
                new = order[done : min(size, 2 * done, done + 2 * SIDE_BY_SIDE)]
                self._insert(links, order[:done], new)
                done += len(new)
        self.entry = order[:1]
        self._adopt()

    def _insert(self, links: np.ndarray, old: np.ndarray, new: np.ndarray) -> None:
        """Link new nodes with their neighbours among the old ones and each other."""
        own = self.points[new]
        among = own @ own.T
        np.fill_diagonal(among, -np.inf)
        width = min(BUILD_BEAM, len(new))
        top = np.argpartition(-among, width - 1, axis=1)[:, :width]
        ids, near = new[top], np.take_along_axis(among, top, 1)
        if len(old):
            self.entry = old[:1]
            found, score = self.search(own, BUILD_BEAM)
            ids, near = np.concatenate([found, ids], axis=1), np.concatenate([score, near], axis=1)
        self._relink(links, new, ids, near)
        # Each new link also leads back.
        source, slot = np.nonzero(links[new] >= 0)
        target, back = links[new][source, slot], new[source]
        order = np.argsort(target, kind="stable")
        target, back = target[order], back[order]
        nodes, begin, times = np.unique(target, return_index=True, return_counts=True)
        for low in range(0, len(nodes), 2 * SIDE_BY_SIDE):
            part = slice(low, low + 2 * SIDE_BY_SIDE)
            most = int(min(times[part].max(), 2 * LINKS))
            place = begin[part, None] + np.arange(most)
            more = np.where(np.arange(most) < times[part, None], back[np.minimum(place, len(back) - 1)], -1)
            ids = np.concatenate([links[nodes[part]], more], axis=1)
            ids = np.sort(ids, axis=1)[:, ::-1]
            ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
            near = np.einsum("nkd,nd->nk", self.points[ids], self.points[nodes[part]])
            self._relink(links, nodes[part], ids, np.where(ids >= 0, near, -np.inf))

    def _adopt(self) -> None:
        """Add links to nodes that few others lead to, from their nearest neighbours, so that searches reach them."""
        links = self.layers[-1]
        known = np.bincount(links[links >= 0], minlength=len(links))
        lonely = np.flatnonzero(known < LINKS // 4)
        source = links[lonely, : LINKS // 4].reshape(-1)
        lonely = np.repeat(lonely, LINKS // 4)[source >= 0]
        source = source[source >= 0]
        order = np.argsort(source, kind="stable")
        source, lonely = source[order], lonely[order]
        _, begin, times = np.unique(source, return_index=True, return_counts=True)
        slot = np.arange(len(source)) - np.repeat(begin, times)
        more = np.full((len(links), int(times.max(initial=0))), -1, dtype=np.int32)
        more[source, slot] = lonely
        self.layers[-1] = np.concatenate([links, more[:, : 2 * LINKS]], axis=1)

    def _relink(self, links: np.ndarray, nodes: np.ndarray, ids: np.ndarray, near: np.ndarray) -> None:
        """Give nodes the most useful of some candidate links."""
        order = np.argsort(-near, axis=1, kind="stable")[:, : 2 * LINKS]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1).astype(np.float32)
        other = self.points[ids]
        chosen = _diverse(near, other @ other.transpose(0, 2, 1), LINKS)
        # What room is left goes to the nearest of the rest.
        rank = np.where(np.isfinite(near), np.where(chosen, 0, 1), 2)
        order = np.argsort(rank, axis=1, kind="stable")[:, :LINKS]
        kept = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(ids, order, 1), -1)
        links[nodes, : kept.shape[1]] = kept

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes found for each query with a beam of `width`: ids and similarities, best first."""
        start = np.broadcast_to(self.entry, (len(queries), 1))
        for links in self.layers[:-1]:
            start = self._walk(links, queries, start, 4)[0]
        return self._walk(self.layers[-1], queries, start, width)

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.points) + 1), dtype=bool)
        ids = np.full((n, width), -1, dtype=np.int64)
        near = np.full((n, width), -np.inf, dtype=np.float32)
        first = min(width, start.shape[1])
        ids[:, :first] = start[:, :first]
        near[:, :first] = np.where(ids[:, :first] >= 0, np.einsum("nkd,nd->nk", self.points[ids[:, :first]], queries), -np.inf)
        seen[rows, ids] = True
        seen[:, -1] = True
        fresh = np.isfinite(near)
        step = min(4, width)
        going = np.arange(n)
        while len(going):
            # Open the best unopened nodes of each beam.
            order = np.argsort(np.where(fresh[going], -near[going], np.inf), axis=1)[:, :step]
            opened = np.take_along_axis(fresh[going], order, 1)
            from_ = np.where(opened, np.take_along_axis(ids[going], order, 1), -1)
            fresh[going[:, None], order] = False
            more = np.where(from_[:, :, None] >= 0, links[from_], -1).reshape(len(going), -1)
            more = np.sort(more, axis=1)
            more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
            more[seen[going[:, None], more]] = -1
            seen[going[:, None], more] = True
            score = np.full(more.shape, -np.inf, dtype=np.float32)
            at, slot = np.nonzero(more >= 0)
            score[at, slot] = np.einsum("nd,nd->n", self.points[more[at, slot]], queries[going[at]])
            ids_all = np.concatenate([ids[going], more], axis=1)
            near_all = np.concatenate([near[going], score], axis=1)
            fresh_all = np.concatenate([fresh[going], np.isfinite(score)], axis=1)
            best = np.argpartition(-near_all, width - 1, axis=1)[:, :width]
            ids[going], near[going] = np.take_along_axis(ids_all, best, 1), np.take_along_axis(near_all, best, 1)
            fresh[going] = np.take_along_axis(fresh_all, best, 1)
            going = going[fresh[going].any(axis=1)]
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


class Shard:
    """The vectors of a shard with their graph, and the beam that its audits ask for."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, least: float) -> None:
        self.ids, self.exact, self.least = ids, points, least
        self.graph = Graph(points.astype(np.float32))
        self.beam = FIRST_BEAM
        samples = self._linked(), self._near_copies()
        # A beam beyond the widest stands for a scan.
        while self.beam <= WIDEST_BEAM and min(self._recall(*sample) for sample in samples) < RECALL:
            self.beam *= 2

    def _linked(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Some of the shard's vectors that have links here, with all of these but the one with itself."""
        rows, links = [], []
        order = np.random.default_rng(5).permutation(len(self.ids))[:SCANNED]
        for low in range(0, len(order), AUDITED):
            part = order[low : low + AUDITED]
            for row, hits in zip(part, self._scan(self.exact[part])):
                if len(hits) > 1 and len(rows) < AUDITED:
                    rows.append(row)
                    links.append(hits[hits != row])
            if len(rows) == AUDITED:
                break
        return self.exact[rows], links

    def _near_copies(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Vectors made from some of the shard's, from equal to just linked, with all their links: like those of other shards, they are no nodes."""
        draw = np.random.default_rng(9)
        near = self.exact[draw.permutation(len(self.ids))[:AUDITED]]
        aside = draw.normal(size=near.shape)
        aside -= np.einsum("nd,nd->n", aside, near)[:, None] * near
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        cosine = np.linspace(1, min(1, self.least + 1e-6), len(near))[:, None]
        copies = cosine * near + np.sqrt(1 - cosine**2) * aside
        return copies, self._scan(copies)

    def _recall(self, vectors: np.ndarray, links: list[np.ndarray]) -> float:
        """The share of its links that a search finds, averaged over vectors, so that a large group counts no more than its members."""
        shares = [np.isin(hits, found).mean() for hits, found in zip(links, self._links(vectors)) if len(hits)]
        return float(np.mean(shares)) if shares else 1.0

    def _scan(self, queries: np.ndarray) -> list[np.ndarray]:
        return [np.flatnonzero(row >= self.least) for row in queries @ self.exact.T]

    def _links(self, queries: np.ndarray) -> list[np.ndarray]:
        found: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(queries)
        going, width = np.arange(len(queries)), self.beam
        while len(going) and width <= WIDEST_BEAM:
            ids, near = self.graph.search(queries[going].astype(np.float32), width)
            # The graph compares in single precision: decide close calls in double.
            close = near >= self.least - 1e-4
            for k, row, hits in zip(going, ids, close):
                hits = row[hits]
                found[k] = hits[self.exact[hits] @ queries[k] >= self.least]
            going, width = going[close.all(axis=1)], width * 4
        for low in range(0, len(going), 64):
            for k, hits in zip(going[low : low + 64], self._scan(queries[going[low : low + 64]])):
                found[k] = hits
        return found

    def links(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """The rows of this shard that each query is linked with."""
        for low in range(0, len(queries), SIDE_BY_SIDE):
            yield from self._links(queries[low : low + SIDE_BY_SIDE])

    def links_within(self) -> Iterator[np.ndarray]:
        """The other rows of this shard that each of its rows is linked with, by its own search or the other's.

        What was found is held as a bit for each two rows, however many links there are.
        """
        rows = len(self.ids)
        found = np.zeros((rows, -(-rows // 8)), dtype=np.uint8)
        for k, hits in enumerate(self.links(self.exact)):
            line = np.zeros(rows, dtype=bool)
            line[hits] = True
            found[k] = np.packbits(line)
        for low in range(0, rows, SIDE_BY_SIDE):
            own = np.unpackbits(found[low : low + SIDE_BY_SIDE], axis=1, count=rows)
            others = np.unpackbits(found[:, low // 8 : (low + SIDE_BY_SIDE) // 8], axis=1)[:, : len(own)].T
            for number, line in zip(self.ids[low:], own | others):
                hits = np.flatnonzero(line)
                yield hits[self.ids[hits] != number]


class Links:
    """The links of a shard's rows, and the smallest id of the shard that each row is known to be connected with."""

    def __init__(self, ids: np.ndarray) -> None:
        self.ids, self.label = ids, ids.copy()
        self.number, self.root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))

    def join(self, rows: np.ndarray) -> int:
        """Connect some rows; returns one that stands for them."""
        tops = np.unique(_tops(self.root, rows))
        self.root[tops] = tops[0]
        self.label[tops[0]] = self.label[tops].min()
        return tops[0]

    def labels(self, rows: np.ndarray) -> np.ndarray:
        return self.label[_tops(self.root, rows)]


def _linker(least: float):
    """Find the links of each shard's vectors with each other and with those that ask it.

    Returns rows of a linked vector, a number of its links, and a vector it is connected with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compared = None
        for shard, ids, points, _ in each_shard(batches, lambda i, p: Shard(i, p, least)):
            links = Links(shard.ids)
            # All of a shard's own vectors ask it in one task: there, compare them with each other once.
            outside = ~np.isin(ids, shard.ids)
            if compared is not shard and not outside.all():
                compared = shard
                for k, hits in enumerate(shard.links_within()):
                    links.number[k] = len(hits)
                    if len(hits):
                        links.join(np.append(hits, k))
            asking, number, reached = [], [], []
            for vector, hits in zip(ids[outside], shard.links(points[outside])):
                if len(hits):
                    links.number[hits] += 1
                    asking.append(vector)
                    number.append(len(hits))
                    reached.append(links.join(hits))
            linked = np.flatnonzero(links.number)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.array(asking, dtype=np.int64), shard.ids[linked]])),
                    pa.array(np.concatenate([np.array(number, dtype=np.int64), links.number[linked]])),
                    pa.array(links.labels(np.concatenate([np.array(reached, dtype=np.int64), linked]))),
                ],
                ["vec_id", "n_links", "joined"],
            )

    return run


def _tops(root: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The top of each node's tree; nodes on the way are pointed nearer to it."""
    top = root[at]
    while (root[top] != top).any():
        top = root[top]
    root[at] = top
    return top


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Group vectors that are linked by a cosine of at least `cosine`.

    vectors: vec_id and embedding; other columns are ignored. Returns a row
    per row given: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable, itself included) and kept
    (vec_id = component_id).

    Null and zero vectors, those with null or non-finite components and those
    of an unusual length are linked with nothing. Repeated rows count as one
    vector, and rows with one vec_id are never linked with each other. A row
    without a vec_id has no component_id, and kept false.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    units = stored(
        usable_vectors(vectors)
        .withColumn("length", length)
        .where("length > 0")
        .select("vec_id", F.transform("embedding", lambda x: x / F.col("length")).alias("point"))
    )
    rows = units.count()
    shards = max(1, round(rows / SHARD))
    # A shard is asked by its own vectors, all in its first turn, and by those of half the other shards.
    turns = -(-rows // (2 * TOGETHER)) or 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    turn = F.pmod(F.hash("vec_id"), F.lit(turns))
    points = units.select("*", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn")).select(
        (own * turns + F.col("turn")).alias("shard"), "vec_id", "point"
    )
    ahead = F.col("ahead")
    queries = (
        units.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards // 2))).alias("ahead"))
        .where((2 * ahead < shards) | (own < ahead))
        .select(
            ((own + ahead) % shards * turns + F.when(ahead == 0, 0).otherwise(turn)).alias("shard"),
            "vec_id",
            "point",
            F.lit(0.0).alias("least"),
        )
    )
    found = stored(meet_in_shards(points, queries).mapInArrow(_linker(cosine), "vec_id long, n_links long, joined long"))
    groups = connected_components(found.select("vec_id", "joined"))
    numbers = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(numbers, "vec_id", "left")
        .join(groups.select(F.col("node").alias("vec_id"), "root"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
            (F.col("vec_id").isNotNull() & F.col("root").isNull()).alias("kept"),
        )
    )
