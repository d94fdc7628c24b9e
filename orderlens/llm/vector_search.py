"""Nearest vectors by inner product with a navigable small-world graph per shard.

Vectors of similar length are dealt at random into shards of bounded size, so that a
few very long ones don't flatten the differences between the others. Each shard gets a
hierarchy of graphs: every node is on the bottom layer and one in ``LINKS`` of a
layer's nodes is also on the next. A node links to near nodes that are not near
each other, plus a few far ones. Neighbours are stored as flat arrays, one row of
fixed width per node. A search walks down the layers and keeps a beam of the best
nodes; the best results of all shards are merged.

The largest inner product is turned into the nearest direction by one more
coordinate that makes all vectors of a shard equally long. Equal vectors share one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storing import stored

SHARD_ROWS = 8192
QUERY_BLOCK = 1024
LINKS = 16
BEAM = 96


def _near_and_apart(vectors: np.ndarray, links: int, rng: np.random.Generator) -> np.ndarray:
    """Links of every node: candidates in order of nearness, leaving out those nearer to a chosen one. -1 fills up."""
    n = len(vectors)
    chosen = np.full((n, links), -1, np.int32)
    near = min(3 * links, n - 1)
    for start in range(0, n, 512):
        rows = np.arange(start, min(n, start + 512))
        scores = vectors[rows] @ vectors.T
        scores[np.arange(len(rows)), rows] = -np.inf
        candidates = np.argpartition(-scores, near - 1, 1)[:, :near] if near else np.zeros((len(rows), 0), np.int64)
        candidates = np.concatenate([candidates, rng.integers(0, n, (len(rows), links))], 1)
        own = np.take_along_axis(scores, candidates, 1)
        order = np.argsort(-own, 1, kind="stable")
        candidates, own = np.take_along_axis(candidates, order, 1), np.take_along_axis(own, order, 1)
        between = vectors[candidates] @ vectors[candidates].transpose(0, 2, 1)
        blocked = ~np.isfinite(own)
        filled = np.zeros(len(rows), np.int64)
        for c in range(candidates.shape[1]):
            take = np.flatnonzero(~blocked[:, c] & (filled < links))
            chosen[rows[take], filled[take]] = candidates[take, c]
            filled[take] += 1
            blocked[take] |= between[take, c] > own[take]
    return chosen


def _both_ways(chosen: np.ndarray, width: int) -> np.ndarray:
    """Adds the reverse of every link while there is room."""
    n, links = chosen.shape
    source, target = np.repeat(np.arange(n), links), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    a, b = np.concatenate([source, target]), np.concatenate([target, source])
    pairs, first = np.unique(a.astype(np.int64) * n + b, return_index=True)
    order = np.sort(first)  # own links come before reversed ones
    a, b = a[order], b[order]
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, np.arange(n))[a]
    table = np.full((n, width), -1, np.int32)
    table[a[place < width], place[place < width]] = b[place < width]
    return table


class SmallWorld:
    """``vectors`` (of equal length), and per layer its nodes and their flat neighbour rows; the bottom layer comes first."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 5) -> SmallWorld:
        rng = np.random.default_rng(seed)
        nodes, layers = np.arange(len(vectors)), []
        while True:
            links = _both_ways(_near_and_apart(vectors[nodes], LINKS, rng), 2 * LINKS)
            layers.append((nodes.astype(np.int32), np.where(links >= 0, nodes[links], -1).astype(np.int32)))
            if len(nodes) <= 2 * LINKS:
                return cls(vectors, layers)
            nodes = nodes[np.sort(rng.permutation(len(nodes))[:len(nodes) // LINKS + 1])]

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, scores) of the best nodes found per query, best first; -1 and -inf fill up."""
        top = self.layers[-1][0]
        found = np.tile(top, (len(queries), 1))
        scores = queries @ self.vectors[top].T
        for depth in range(len(self.layers) - 1, -1, -1):
            found, scores = self._walk(queries, found, scores, depth, beam if depth == 0 else LINKS)
        return found, scores

    def _walk(self, queries, found, scores, depth, beam):
        nodes, links = self.layers[depth]
        row = np.full(len(self.vectors), -1, np.int32)
        row[nodes] = np.arange(len(nodes))
        everyone = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        seen[everyone, found] = True
        opened = found < 0
        step = 4
        while True:
            waiting = np.where(opened, -np.inf, scores)
            best = np.argpartition(-waiting, min(step, waiting.shape[1]) - 1, 1)[:, :step]
            go = np.take_along_axis(waiting, best, 1) > -np.inf
            if not go.any():
                return found, scores
            np.put_along_axis(opened, best, True, 1)
            active = go.any(1)
            near = links[row[np.take_along_axis(found, best, 1)[active]]]
            near[~go[active]] = -1
            near = np.sort(near.reshape(active.sum(), -1), 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            who = everyone[active]
            near[seen[who, near]] = -1
            seen[who, near] = True
            more = np.full(near.shape, -np.inf, np.float32)
            i, j = np.nonzero(near >= 0)
            more[i, j] = np.einsum("nd,nd->n", queries[who[i, 0]], self.vectors[near[i, j]])
            new_found, new_scores = np.full((len(queries), near.shape[1]), -1, np.int32), np.full((len(queries), near.shape[1]), -np.inf, np.float32)
            new_found[active], new_scores[active] = near, more
            found, scores = np.concatenate([found, new_found], 1), np.concatenate([scores, new_scores], 1)
            opened = np.concatenate([opened, new_found < 0], 1)
            order = np.argsort(-scores, 1, kind="stable")[:, :beam]
            found, scores, opened = (np.take_along_axis(x, order, 1) for x in (found, scores, opened))


def _equally_long(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` scaled to at most length 1, with one more coordinate that makes them all that long."""
    exact = vectors.astype(np.float64)
    lengths = np.sqrt(np.einsum("nd,nd->n", exact, exact))
    longest = lengths.max()
    return np.concatenate([exact / longest, np.sqrt(np.maximum(1 - (lengths / longest) ** 2, 0))[:, None]], 1).astype(np.float32)


def _of_size(vector: str, dims: int) -> Column:
    """A vector with ``dims`` components: a shorter one goes on with zeros, which add nothing to an inner product."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dims)
    return F.slice(F.concat(F.col(vector).cast("array<float>"), zeros), 1, dims)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(vectors.to_pylist(), np.float32).reshape(len(vectors), -1)


_INDEX = pa.schema([("shard", pa.int64()), ("ids", pa.binary()), ("starts", pa.binary()), ("vectors", pa.binary()), ("dims", pa.int32()),
                    ("nodes", pa.list_(pa.binary())), ("links", pa.list_(pa.binary()))])


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A stored index with one row per shard of ``vectors`` (``vec_id``, ``embedding``); every vector is in it.

    Vectors of different size are treated as if the shorter ones went on with zeros.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    # Lengths in one class differ by a factor of four at most; unit vectors lie inside a class.
    sized = vectors.select("vec_id", "embedding", F.floor(F.log2(squares) / 4 + 0.5).cast("int").alias("length_class"))
    # There are at most a few hundred classes.
    classes = sized.groupBy("length_class").agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("dims")).orderBy("length_class").collect()
    dims, first, shards = max((c["dims"] for c in classes), default=1), 0, F.lit(0).cast("long")
    for c in classes:
        own = -(-c["rows"] // shard_rows)
        shards = F.when(F.col("length_class") == c["length_class"], F.pmod(F.xxhash64("vec_id"), F.lit(own)) + first).otherwise(shards)
        first += own

    def build(shard: pa.Table) -> pa.Table:
        own = _matrix(shard["embedding"])
        distinct, node = np.unique(own, axis=0, return_inverse=True)
        ids = shard["vec_id"].to_numpy()
        order = np.lexsort((ids, node.ravel()))
        world = SmallWorld.build(_equally_long(distinct))
        return pa.Table.from_pylist([{
            "shard": shard["shard"][0].as_py(), "ids": ids[order].tobytes(), "dims": own.shape[1], "vectors": distinct.tobytes(),
            "starts": np.searchsorted(node.ravel()[order], np.arange(len(distinct) + 1)).astype(np.int64).tobytes(),
            "nodes": [n.tobytes() for n, _ in world.layers], "links": [k.tobytes() for _, k in world.layers]}], _INDEX)

    placed = sized.select(shards.alias("shard"), "vec_id", _of_size("embedding", dims).alias("embedding"))
    return stored(placed.groupBy("shard").applyInArrow(
        build, "shard long, ids binary, starts binary, vectors binary, dims int, nodes array<binary>, links array<binary>"), "vector-index")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding has only finite numbers, at least one of them not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_vectors(queries: DataFrame, index: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of the index with the largest inner product for every query, found through its graphs.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; a vector with
    the query's own id is left out and ties go to the smaller id. Queries are sent
    to every shard in blocks. Fewer than ``k`` rows come back only if the index holds
    fewer vectors. Use ``usable_vectors`` on both sides first.
    """
    dims = index.agg(F.max("dims")).first()[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, len(rows), QUERY_BLOCK):
                part = rows.slice(start, QUERY_BLOCK)
                yield pa.RecordBatch.from_arrays([pa.array([part["vec_id"].to_numpy().tobytes()]), pa.array(
                    [_matrix(part["embedding"]).tobytes()])], ["query_ids", "queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                ids, starts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["starts"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(starts) - 1, -1)
                world = SmallWorld(_equally_long(vectors), [(np.frombuffer(n, np.int32), np.frombuffer(m, np.int32).reshape(-1, 2 * LINKS))
                                             for n, m in zip(row["nodes"], row["links"])])
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"], np.float32).reshape(len(query_ids), -1)
                for start in range(0, len(queries), 256):
                    part = queries[start:start + 256]
                    scaled = part / np.maximum(np.abs(part).max(1, keepdims=True), np.finfo(np.float32).tiny)
                    longer = np.concatenate([scaled, np.zeros((len(part), 1), np.float32)], 1)
                    found, _ = world.search(longer, max(BEAM, 3 * k))
                    i, j = np.nonzero(found >= 0)
                    node = found[i, j]
                    exact = np.einsum("nd,nd->n", part[i].astype(np.float64), vectors[node].astype(np.float64))
                    # Equal vectors: only the k + 1 smallest ids can be among the k best.
                    copies = np.minimum(np.diff(starts)[node], k + 1)
                    at = np.repeat(starts[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                    query, score, vec = np.repeat(query_ids[start:start + 256][i], copies), np.repeat(exact, copies), ids[at]
                    other = query != vec
                    query, score, vec = query[other], score[other], vec[other]
                    order = np.lexsort((vec, -score, query))
                    query, score, vec = query[order], score[order], vec[order]
                    own = np.arange(len(query)) - np.searchsorted(query, query) < k
                    yield pa.RecordBatch.from_arrays([pa.array(query[own]), pa.array(vec[own]), pa.array(score[own])],
                                                     ["query_id", "vec_id", "score"])

    blocks = stored(queries.select("vec_id", _of_size("embedding", dims or 1).alias("embedding")).mapInArrow(pack, "query_ids binary, queries binary"), "query-blocks")
    # Every query is meant to meet every shard; this pairs blocks with shards, not rows with rows. The hint keeps Spark
    # from sending one side whole to every executor, and from shuffling a copy of the queries for every shard.
    found = index.join(blocks.hint("shuffle_replicate_nl")).mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
