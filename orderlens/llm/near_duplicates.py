"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set: its runs of five words, each weighted by how often
it occurs. Darts are thrown at random into the area of every element (weight times
rank); they depend on the element only, so equal elements get equal darts. A
document keeps the darts that fall below its weights and, for each coordinate of
the signature, the earliest one. Two documents agree in a coordinate with a
probability equal to their weighted Jaccard similarity. Only ranks up to a limit
that fits the document's total weight are looked at, so an element costs one hash
unless it is hit.

Documents with equal weighted sets form one class at once. Classes that share a band
of their signatures are compared on whole signatures, and close pairs are checked
on the texts themselves. Links are then followed to connected groups. In large bands
only the closest partners of every member are checked that way. Where such a band still
holds several groups, the word runs of its members go to the task that compares the
band; it checks all close pairs and returns no more links than are needed to join groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storing import small_side, stored
from orderlens.llm.textbytes import BLOCK_TEXTS, WordBlock, as_bytes, mix64, text_blocks

SHINGLE_WORDS = 5
COORDINATES = 64
BAND_ROWS = 4
BANDS = COORDINATES // BAND_ROWS

#: Members of a band compared at once; larger bands are compared tile by tile.
TILE = 2048
#: Agreement of signatures from which a pair is checked.
MAYBE = 0.62
#: In bands of up to so many members all close pairs are checked at once.
SMALL_BAND = 8
#: Closest partners of a member of a larger band that are checked at first.
PARTNERS = 3
#: Members, and bytes of their word runs, that are compared at once where a band holds several groups.
RUN_TILE, RUN_TILE_BYTES = 1024, 16 << 20
#: Word runs looked at together when overlaps are counted.
RUN_COLUMNS = 8192

_UNIT = 2.0 ** -64
_ELEMENT_BITS = np.uint64(50)


def weighted_shingles(block: WordBlock, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, element, weight) of the distinct word runs of each document, in order of document."""
    doc, shingle = block.shingles(width)
    # Sorting plain numbers is much faster than sorting by two keys: 14 bits of document, 50 of element.
    keys = np.sort((doc.astype(np.uint64) << _ELEMENT_BITS) | (shingle >> (np.uint64(64) - _ELEMENT_BITS)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    weight = np.diff(np.append(first, len(keys))).astype(np.float64)
    keys = keys[first]
    return (keys >> _ELEMENT_BITS).astype(np.int64), keys & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1)), weight


def _throw(element: np.ndarray, weight: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(element's position, dart, rank) of all darts below ``weight`` with a rank of at most ``limit``.

    The area of an element is cut into regions by weight: [0, 1), [1, 2), [2, 4) and so on.
    """
    hits, darts, ranks = [], [], []
    low, high, region = 0.0, 1.0, 0
    own = np.arange(len(element))
    while len(own):
        at, seed = own, mix64(element[own] + (np.uint64(region + 1) << np.uint64(56)))
        rank = np.zeros(len(own))
        while len(at):
            seed = mix64(seed + np.uint64(0xD1B54A32D192ED03))
            # Gaps between darts in a region are exponential, with its width as the rate.
            rank = rank - np.log((seed.astype(np.float64) + 1) * _UNIT) / (high - low)
            near = rank <= limit[at]
            at, seed, rank = at[near], seed[near], rank[near]
            height = low + (high - low) * (mix64(seed ^ np.uint64(0xA0761D6478BD642F)).astype(np.float64) * _UNIT)
            hit = height < weight[at]
            hits.append(at[hit]), darts.append(seed[hit]), ranks.append(rank[hit])
        low, high, region = high, high * 2, region + 1
        own = own[weight[own] > low]
    return np.concatenate(hits), np.concatenate(darts), np.concatenate(ranks)


def dart_signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, documents: int,
                    coordinates: int = COORDINATES) -> np.ndarray:
    """Signatures of weighted sets given as rows in order of ``doc``; a row of zeros for an empty set."""
    signatures = np.zeros((documents, coordinates), np.uint64)
    totals = np.bincount(doc, weight, documents)
    darts_wanted = coordinates * (np.log(coordinates) + 2)
    todo = totals > 0
    while todo.any():
        mine = todo[doc]
        owner = doc[mine]
        at, dart, rank = _throw(element[mine], weight[mine], darts_wanted / totals[owner])
        cell = owner[at] * coordinates + (mix64(dart) % np.uint64(coordinates)).astype(np.int64)
        earliest = np.full(documents * coordinates, np.inf)
        np.minimum.at(earliest, cell, rank)
        first = rank == earliest[cell]
        signatures.ravel()[cell[first]] = dart[first]
        # Where a coordinate got no dart, look at twice as many ranks.
        todo &= np.isinf(earliest.reshape(documents, coordinates)).any(1)
        darts_wanted *= 2
    return signatures


def sign_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``signature`` (digest of the weighted set), ``marks`` (a byte per coordinate) and ``bands``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts, ids = as_bytes(rows["text"]), rows["doc_id"]
            for first, last in text_blocks(texts):
                doc, element, weight = weighted_shingles(WordBlock(texts[first:last]))
                found = dart_signatures(doc, element, weight, last - first)
                # Different texts may have equal signatures, so the digest also covers a sum over the whole set.
                whole = np.zeros(last - first, np.uint64)
                np.add.at(whole, doc, mix64(element + (weight.astype(np.uint64) << _ELEMENT_BITS)))
                bands = np.zeros((last - first, BANDS), np.uint64)
                for row in range(BAND_ROWS):
                    bands = mix64(bands + found[:, row::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    ids[first:last], pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in np.column_stack([found, whole])], pa.binary()),
                    pa.array([s.tobytes() for s in (found >> np.uint64(7)).astype(np.uint8)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel())),
                ], ["doc_id", "signature", "marks", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, signature binary, marks binary, bands array<long>")


def close_pairs(a: np.ndarray, b: np.ndarray, same: bool, least: float = MAYBE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``a``, row of ``b``, agreement) where marks agree enough; with ``same``, each pair of one set once."""
    rows, columns, shares = [], [], []
    step = max(1, (1 << 24) // max(1, b.size))
    for start in range(0, len(a), step):
        agree = (a[start:start + step, None, :] == b[None, :, :]).mean(2, dtype=np.float32)
        i, j = np.nonzero(agree >= least)
        if same:
            i, j = i[keep := i + start < j], j[keep]
        rows.append(i + start), columns.append(j), shares.append(agree[i, j])
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(shares)


def linking_pairs(i: np.ndarray, j: np.ndarray, share: np.ndarray, size: int, partners: int = PARTNERS) -> np.ndarray:
    """Positions of the pairs with the closest partners of every member, and of a spanning forest of the closest pairs.

    The forest is enough to connect all members if its pairs are confirmed.
    """
    order = np.argsort(-share, kind="stable")
    i, j = i[order], j[order]
    both, pair = np.concatenate([i, j]), np.tile(np.arange(len(order)), 2)
    by_member = np.lexsort((pair, both))
    starts = np.searchsorted(both[by_member], np.arange(size))
    level = np.full(len(order), size)
    np.minimum.at(level, pair[by_member], np.arange(len(both)) - starts[both[by_member]])
    keep = level < partners
    tree = np.arange(size)
    while len(apart := np.flatnonzero(tree[i] != tree[j])):
        _, best = np.unique(np.concatenate([tree[i[apart]], tree[j[apart]]]), return_index=True)
        for n in np.unique(apart[best % len(apart)]).tolist():
            keep[n] = True
            a, b = tree[i[n]], tree[j[n]]
            if a != b:
                tree[tree == max(a, b)] = min(a, b)
    return order[keep]


def _run_pairs(marks: np.ndarray, tiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Close pairs among the members of one band, or between the two tiles given, and how well they agree."""
    one = tiles == tiles[0]
    if one.all():
        return close_pairs(marks, marks, True)
    a, b = np.flatnonzero(one), np.flatnonzero(~one)
    i, j, share = close_pairs(marks[a], marks[b], False)
    return a[i], b[j], share


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``run``, cut so that no run is divided."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if len(rows):
            run = rows["run"].to_numpy()
            last = int(np.searchsorted(run, run[-1]))  # the last run may go on in the next batch
            held = rows.slice(last)
            if last:
                yield rows.slice(0, last)
    if held is not None:
        yield held


def _runs(rows: pa.Table) -> np.ndarray:
    run = rows["run"].to_numpy()
    return np.append(np.flatnonzero(np.append(True, run[1:] != run[:-1])), len(run))


def _marks(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(len(rows), COORDINATES)


def in_runs(members: DataFrame, tiles: Column) -> DataFrame:
    """Members dealt by ``run``: a whole band, or a pair of the ``tiles`` that a crowded band is cut into."""
    return (members.withColumn("tile", F.pmod(F.xxhash64("doc_id"), tiles).cast("int"))
            .withColumn("other", F.explode(F.when(tiles > 1, F.sequence(F.lit(0), tiles.cast("int") - 1)).otherwise(F.array(F.lit(0)))))
            .withColumn("run", F.when(tiles > 1, F.xxhash64("band", F.least("tile", "other"), F.greatest("tile", "other"))).otherwise(F.col("band"))))


def candidate_links(classes: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of classes (``doc_id``, ``marks``, ``bands``) that share a band and agree enough.

    The stored table ``crowded`` has the ``band`` and ``count`` of bands with more than ``TILE`` members.
    """
    members = classes.select("doc_id", "marks", F.explode("bands").alias("band")).join(small_side(crowded), "band", "left")
    placed = in_runs(members, F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1))).select("run", "doc_id", "marks", "tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches):
            bounds, ids, tile, marks = _runs(rows), rows["doc_id"].to_numpy(), rows["tile"].to_numpy(), _marks(rows)
            sizes = np.diff(bounds)
            twos = bounds[:-1][sizes == 2]
            near = twos[(marks[twos] == marks[twos + 1]).mean(1, dtype=np.float32) >= MAYBE]
            found = [(ids[near], ids[near + 1])]
            for n in np.flatnonzero(sizes > 2).tolist():
                part = slice(bounds[n], bounds[n + 1])
                i, j, share = _run_pairs(marks[part], tile[part])
                if sizes[n] > SMALL_BAND and len(i):
                    keep = linking_pairs(i, j, share, sizes[n])
                    i, j = i[keep], j[keep]
                found.append((ids[part][i], ids[part][j]))
            a, b = (np.concatenate(c) for c in zip(*found))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return (placed.repartition("run").sortWithinPartitions("run").mapInArrow(compare, "a long, b long")
            .where("a < b").distinct())


def text_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the word runs of two texts."""
    texts, found = [t for pair in zip(as_bytes(a), as_bytes(b)) for t in pair], [np.zeros(0)]
    pairs = [a + b for a, b in zip(texts[::2], texts[1::2])]
    for first, last in text_blocks(pairs, most=BLOCK_TEXTS // 2):
        doc, element, weight = weighted_shingles(WordBlock(texts[2 * first:2 * last]))
        total = np.bincount(doc // 2, weight, last - first)
        order = np.lexsort((element, doc // 2))
        pair, element, weight = doc[order] // 2, element[order], weight[order]
        same = np.flatnonzero((pair[1:] == pair[:-1]) & (element[1:] == element[:-1]))
        shared = np.bincount(pair[same], np.minimum(weight[same], weight[same + 1]), last - first)
        found.append(shared / np.maximum(total - shared, 1))
    return pa.array(np.concatenate(found))


def compared_links(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored ``candidates`` with the ``similarity`` of their texts."""
    ids = stored(candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-documents")
    texts = stored(docs.select("doc_id", "text").join(small_side(ids), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared-texts")
    pairs = (candidates.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return pairs.select("a", "b", F.arrow_udf(text_similarity, "double")("text_a", "text_b").alias("similarity"))


def coded_runs(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``codes``: a 32-bit number for each word run of the text, another one for each repetition."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts, ids = as_bytes(rows["text"]), rows["doc_id"]
            for first, last in text_blocks(texts):
                doc, element, weight = weighted_shingles(WordBlock(texts[first:last]))
                weight = weight.astype(np.int64)
                nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
                codes = (mix64(np.repeat(element, weight) + (nth.astype(np.uint64) << _ELEMENT_BITS)) >> np.uint64(32)).astype(np.uint32)
                ends = np.cumsum(np.bincount(doc, weight, last - first)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([ids[first:last], pa.Array.from_buffers(
                    pa.binary(), last - first, [None, pa.py_buffer(4 * np.append(np.int32(0), ends)), pa.py_buffer(codes)])], ["doc_id", "codes"])

    return texts.mapInArrow(encode, "doc_id long, codes binary")


def overlaps(codes: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many codes the members of each pair share."""
    owner, code = np.repeat(np.arange(len(codes)), [len(c) for c in codes]), np.concatenate(codes)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    again = np.append(code[1:] == code[:-1], False)
    shared = again | np.append(False, again[:-1])  # codes of a single member can't overlap
    owner, code = owner[shared], code[shared]
    column = np.cumsum(np.append(False, code[1:] != code[:-1]))[:len(code)]
    found = np.zeros(len(i), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, RUN_COLUMNS):
        first, last = np.searchsorted(column, (start, start + RUN_COLUMNS))
        held = np.zeros((len(codes), RUN_COLUMNS), bool)
        held[owner[first:last], column[first:last] - start] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        for at in range(0, len(i), 1 << 14):
            both = slice(at, at + (1 << 14))
            found[both] += np.bitwise_count(bits[i[both]] & bits[j[both]]).sum(1, dtype=np.int64)
    return found


def joining_links(grouped: DataFrame, bands: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` that join different groups of similar members in the given ``bands``.

    ``grouped`` has ``doc_id``, ``marks``, ``bands`` and ``group_id``. Every close pair of
    different groups is decided by the word runs of its ``texts``; a task returns fewer links than it has groups.
    """
    members = grouped.select("doc_id", "marks", "group_id", F.explode("bands").alias("band")).join(small_side(bands), "band", "left_semi")
    members = stored(members, "open-band-members")
    wanted = stored(members.select("doc_id").distinct(), "open-band-documents")
    codes = stored(coded_runs(texts.select("doc_id", "text").join(small_side(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"])), "coded-runs")
    sizes = stored(members.join(small_side(codes.select("doc_id", F.length("codes").alias("bytes"))), "doc_id").groupBy("band").agg(
        F.greatest(F.ceil(F.count("*") / RUN_TILE), F.ceil(F.sum("bytes") / RUN_TILE_BYTES), F.lit(1)).alias("tiles")), "open-band-tiles")
    placed = in_runs(members.join(small_side(sizes), "band"), F.col("tiles")).select("run", "doc_id", "marks", "group_id", "tile").join(codes, "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_runs(batches):
            for first, last in zip((bounds := _runs(rows))[:-1], bounds[1:]):
                run = rows.slice(first, last - first)
                i, j, _ = _run_pairs(_marks(run), run["tile"].to_numpy())
                names, group = np.unique(run["group_id"].to_numpy(), return_inverse=True)
                apart = group[i] != group[j]
                i, j = i[apart], j[apart]
                if not len(i):
                    continue
                own = [np.frombuffer(c, np.uint32) for c in run["codes"].to_pylist()]
                size, both = np.array([len(c) for c in own]), overlaps(own, i, j)
                similarity = both / np.maximum(size[i] + size[j] - both, 1)
                i, j, similarity = (x[similarity >= least] for x in (i, j, similarity))
                if len(i):
                    links = linking_pairs(group[i], group[j], similarity, len(names), 0)
                    yield pa.RecordBatch.from_arrays([pa.array(names[group[i[links]]]), pa.array(names[group[j[links]]])], ["a", "b"])

    return placed.repartition("run").sortWithinPartitions("run").mapInArrow(compare, "a long, b long").distinct()


def linked_groups(docs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """``node`` and ``group_id`` of all classes with a similar one.

    Every close pair of classes ends up inside one group or is turned down by its texts.
    """
    sizes = stored(classes.select(F.explode("bands").alias("band")).groupBy("band").count().where(F.col("count") > SMALL_BAND), "large-bands")
    candidates = stored(candidate_links(classes, stored(sizes.where(F.col("count") > TILE), "crowded-bands")), "candidate-links")
    groups = stored(connected_groups(compared_links(docs, candidates).where(F.col("similarity") >= least).select("a", "b")), "groups")
    grouped = stored(classes.join(small_side(groups.withColumnRenamed("node", "doc_id")), "doc_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "doc_id")), "grouped-classes")
    bands = stored(grouped.select("group_id", F.explode("bands").alias("band")).join(small_side(sizes.select("band")), "band", "left_semi")
                   .groupBy("band").agg(F.min("group_id").alias("least"), F.max("group_id").alias("most")).where("least < most").select("band"), "open-bands")
    if bands.isEmpty():
        return groups
    links = joining_links(grouped, bands, docs, least)
    return connected_groups(groups.select(F.col("node").alias("a"), F.col("group_id").alias("b")).union(links))


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group_id`` (smallest node it is connected to) for all nodes of the links ``a``, ``b``.

    Every round points each node's neighbours at the smallest node around, first
    among larger neighbours and then among smaller ones, until only stars are left.
    """
    edges, before = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        around = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # The smallest node of a star keeps its own links.
        large = stored(large.where("a != b").distinct(), "larger-links")
        around = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(around, "a").select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        edges = stored(small.where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group_id")).union(
                edges.select("b", "b").distinct())
        before = now


def near_duplicate_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``group_id`` of every document; near duplicates share the smallest id among them.

    Documents are linked if the weighted Jaccard similarity of their runs of five
    words is at least ``least``; groups follow links. A text of fewer than five
    words is one run. Null and empty texts are copies of each other. Repeated
    rows are returned as often as they occur; other columns are ignored.
    """
    signed = stored(sign_documents(docs), "signatures")
    classes = stored(signed.groupBy("signature").agg(
        F.min("doc_id").alias("doc_id"), F.first("marks").alias("marks"), F.first("bands").alias("bands")), "signature-classes")
    groups = linked_groups(docs, classes, least)
    named = stored(classes.select("signature", F.col("doc_id").alias("node")).join(small_side(groups), "node", "left")
                   .select("signature", F.coalesce("group_id", "node").alias("group_id")), "class-groups")
    return signed.select("doc_id", "signature").join(small_side(named), "signature").select("doc_id", "group_id")


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The document that gives its id to each group, once, with all columns of ``docs``."""
    kept = stored(groups.where("doc_id = group_id").groupBy("doc_id").count(), "kept-documents")
    found = docs.join(small_side(kept.select("doc_id")), "doc_id", "left_semi").select(*docs.columns)
    return found.dropDuplicates(["doc_id"]) if kept.where("count > 1").limit(1).count() else found
