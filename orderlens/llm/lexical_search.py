"""Ranked search by words, with Block-Max MaxScore over an index in shards.

A shard indexes the documents of one stretch of a table. For each term it holds the
documents in blocks, with the largest impact in every block. A search starts with
the terms that can add most. Once the terms left can't lift a new document among the
best ones, only documents already met go on. For those, the block maxima of a term tell
which blocks are worth unpacking. The best documents of all shards are merged by Spark.

An impact is what one occurrence count adds to a score before the term's weight:
``1e9 * tf // (1000 * tf + 12 * norm)``, where the norm of a document grows with its length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storing import small_side, stored
from orderlens.llm.textbytes import WordBlock, as_bytes, text_blocks

#: Bytes that are neither digits nor letters; bytes from 0x80 on are parts of letters.
SEPARATORS = np.array([not (chr(b).isalnum() or b > 0x7F) for b in range(256)])

#: Postings per block.
BLOCK = 128
#: Largest shard, in documents and in bytes of text. Places in a shard take 16 bits.
SHARD_DOCS, SHARD_BYTES = 1 << 16, 16 << 20
#: Query terms that are searched in one pass over the index.
PASS_TERMS = 1_000_000

_INDEX = "shard long, term long, docs long, firsts binary, best binary, gaps binary, counts binary"


def terms_of(texts: list[bytes]) -> WordBlock:
    """Terms of the texts as hashes: runs of digits and letters, A-Z in lower case."""
    return WordBlock([t.lower() for t in texts], SEPARATORS)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Documents with a term, and terms in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = as_bytes(rows["text"])
            for first, last in text_blocks(texts):
                gap = SEPARATORS[np.frombuffer(b"\n" + b"\n".join(texts[first:last]), np.uint8)]
                starts = np.flatnonzero(gap[:-1] & ~gap[1:])
                ends = np.cumsum([len(t) + 1 for t in texts[first:last]])
                own = np.diff(np.searchsorted(starts, np.append(0, ends)))
                yield pa.RecordBatch.from_pydict({"documents": [int((own > 0).sum())], "terms": [int(own.sum())]})

    row = docs.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def impacts(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * norms)


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values``; ``starts`` ends with their number."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer((starts * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _shard_rows(shard: int, ids: np.ndarray, words: list[WordBlock], documents: int, terms: int) -> pa.RecordBatch:
    """Posting lists of a shard by term; the row without a term holds the documents' ids and norms."""
    lengths = np.concatenate([np.diff(w.bounds) for w in words])
    norms = 75 + 25 * lengths * documents // max(1, terms)
    hashes = np.concatenate([w.hashes for w in words])
    order = np.argsort(hashes, kind="stable")
    term, doc = hashes[order], np.repeat(np.arange(len(lengths)), lengths)[order]
    starts = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1]))[:len(term)])
    counts = np.diff(np.append(starts, len(term)))
    term, doc = term[starts], doc[starts]
    lists = np.flatnonzero(np.append(True, term[1:] != term[:-1])[:len(term)])
    sizes = np.diff(np.append(lists, len(term)))
    opens = (np.arange(len(term)) - np.repeat(lists, sizes)) % BLOCK == 0
    blocks = np.flatnonzero(opens)
    gaps = np.where(opens, 0, np.diff(doc, prepend=0)).astype(np.uint16)
    best = np.maximum.reduceat(impacts(counts, norms[doc]), blocks) if len(blocks) else blocks
    in_blocks, in_lists = np.append(np.searchsorted(blocks, lists), len(blocks)), np.append(lists, len(term))
    own = [_binary(ids, np.array([0, len(ids)])), _binary(norms, np.array([0, len(norms)]))]
    none = pa.array([b""], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(lists) + 1, shard))] + [pa.concat_arrays(x) for x in (
        [pa.array([None], pa.int64()), pa.array(term[lists].view(np.int64))], [pa.array([len(ids)]), pa.array(sizes)],
        [none, _binary(doc[blocks].astype(np.int32), in_blocks)], [none, _binary(best.astype(np.int32), in_blocks)],
        [own[0], _binary(gaps, in_lists)], [own[1], _binary(counts.astype(np.uint32), in_lists)])],
        ["shard", "term", "docs", "firsts", "best", "gaps", "counts"])


def build_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """The stored index of all ``docs`` (``doc_id``, ``text``) and the number of documents with a term.

    Null texts have no terms. Rows without an id are not indexed; those that repeat an
    id are documents of their own.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    documents, terms = corpus_size(docs)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, words, size = TaskContext.get().partitionId() << 32, [], [], 0
        for rows in batches:
            texts, own = as_bytes(rows["text"]), rows["doc_id"].to_numpy()
            for first, last in text_blocks(texts):
                block = sum(map(len, texts[first:last]))
                if ids and (size + block > SHARD_BYTES or sum(map(len, ids)) + last - first > SHARD_DOCS):
                    yield _shard_rows(shard, np.concatenate(ids), words, documents, terms)
                    shard, ids, words, size = shard + 1, [], [], 0
                ids.append(own[first:last]), words.append(terms_of(texts[first:last]))
                size += block
        if ids:
            yield _shard_rows(shard, np.concatenate(ids), words, documents, terms)

    return stored(docs.mapInArrow(index, _INDEX), "lexical-index"), documents


class Postings:
    """The documents of one term in a shard; blocks are unpacked when they are needed."""

    def __init__(self, row: dict, norms: np.ndarray):
        self.firsts, self.best = np.frombuffer(row["firsts"], np.int32), np.frombuffer(row["best"], np.int32).astype(np.int64)
        self.gaps, self.counts = np.frombuffer(row["gaps"], np.uint16), np.frombuffer(row["counts"], np.uint32)
        self.norms, self.most, self.whole = norms, int(self.best.max()), None

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places of documents, impacts) of the given blocks."""
        at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        at = at[at < len(self.gaps)]
        gone = np.cumsum(self.gaps[at], dtype=np.int64)
        which = np.arange(len(at)) // BLOCK
        docs = gone - gone[::BLOCK][which] + self.firsts[blocks][which]
        return docs, impacts(self.counts[at], self.norms[docs])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self.unpack(np.arange(len(self.firsts)))
        return self.whole


def _kth(scores: np.ndarray, k: int) -> int:
    """The ``k``-th largest score, or 1 if there are fewer: a document needs a score above 0."""
    return max(1, int(np.partition(scores, len(scores) - k)[len(scores) - k])) if len(scores) >= k else 1


def search_shard(postings: list[Postings], weights: list[int], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of all documents of a shard that can be among its ``k`` best, ties included."""
    bounds = np.array([p.most * w for p, w in zip(postings, weights)], np.int64)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the terms from here on can add
    scores, least, done = np.zeros(size, np.int64), 1, 0
    while done < len(order) and rest[done] >= least:
        docs, impact = postings[order[done]].all()
        scores[docs] += weights[order[done]] * impact
        done += 1
        least = _kth(scores, k)
    met = np.flatnonzero((scores > 0) & (scores + rest[done] >= least))
    own = scores[met]
    for n in range(done, len(order)):
        term, weight = postings[order[n]], weights[order[n]]
        block = np.searchsorted(term.firsts, met, "right") - 1
        may_add = np.where(block >= 0, weight * term.best[block], 0)
        keep = own + may_add + rest[n + 1] >= least
        met, own, block = met[keep], own[keep], block[keep]
        worth = np.unique(block[block >= 0])
        if len(worth):
            docs, impact = term.unpack(worth)
            at = np.minimum(np.searchsorted(docs, met), len(docs) - 1)
            own = own + np.where(docs[at] == met, weight * impact[at], 0)
            least = max(least, _kth(own, k))
    best = own >= _kth(own, k)
    return met[best], own[best]


def query_terms(items: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """``item_id``, ``term`` and ``weight`` (times its occurrences in the item) of all terms that some document holds."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = as_bytes(rows["text"])
            for first, last in text_blocks(texts):
                words = terms_of(texts[first:last])
                yield pa.RecordBatch.from_arrays([rows["item_id"].slice(first, last - first).take(pa.array(words.doc)), pa.array(words.hashes.view(np.int64))],
                                                 ["item_id", "term"])

    wanted = items.where("item_id IS NOT NULL").select("item_id", "text").distinct()
    terms = stored(wanted.mapInArrow(split, wanted.select("item_id").schema.add("term", "long")).groupBy("item_id", "term").count(), "query-terms")
    held = index.where("term IS NOT NULL").select("term", "docs").join(small_side(terms.select("term").distinct()), "term", "left_semi")
    found = stored(held.groupBy("term").agg(F.sum("docs").alias("docs")), "query-term-documents")

    def weigh(docs: pa.Array) -> pa.Array:
        return pa.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in docs.to_pylist()], pa.int64())

    return stored(terms.join(small_side(found), "term").select(
        "item_id", "term", (F.col("count") * F.arrow_udf(weigh, "long")("docs")).alias("weight")), "query-weights")


def _search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Best documents of every shard for queries that are few enough to be sent to all tasks."""
    rows = queries.toArrow().sort_by([("item_id", "ascending")])
    item, term, weight = rows["item_id"].to_numpy(), rows["term"].to_pylist(), rows["weight"].to_pylist()
    starts = np.append(np.flatnonzero(np.append(True, item[1:] != item[:-1])[:len(item)]), len(item)).tolist()
    wanted = index.join(small_side(queries.select("term").distinct()), "term", "left_semi").union(index.where("term IS NULL").select("term", *[
        c for c in index.columns if c != "term"]))

    def search(shard: pa.Table) -> pa.Table:
        rows = {r["term"]: r for r in shard.to_pylist()}
        own = rows.pop(None)
        ids, norms = np.frombuffer(own["gaps"], np.int64), np.frombuffer(own["counts"], np.int64)
        lists = {t: Postings(r, norms) for t, r in rows.items()}
        found = [(np.zeros(0, item.dtype), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for first, last in zip(starts[:-1], starts[1:]):
            known = [n for n in range(first, last) if term[n] in lists]
            place, score = search_shard([lists[term[n]] for n in known], [weight[n] for n in known], len(ids), k)
            best = np.lexsort((ids[place], -score))[:k]
            found.append((np.full(len(best), item[first]), ids[place[best]], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["item_id", "doc_id", "score"])

    schema = queries.select("item_id").schema.add("doc_id", "long").add("score", "long")
    return wanted.groupBy("shard").applyInArrow(search, schema)


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores are
    ordered by ``doc_id``. A score sums, over the item's terms with repeats, the impact of
    the term in the document times ``floor(1000 * ln((2N + 2) / (2df + 1)))``. Items
    without an id are left out; texts that share an id are searched as one. Terms are
    compared by 64-bit hashes. Item ids are numbers.
    """
    index, documents = build_index(docs)
    queries = query_terms(items, index, documents)
    passes = max(1, -(-queries.count() // PASS_TERMS))
    found = reduce(DataFrame.union, [_search(index, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n), k) for n in range(passes)])
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
