"""Scoring documents with a byte model trained on the corpus itself.

The corpus is read in chunks of a few megabytes. Each chunk lists its
distinct byte grams and words with their training counts; the lists are cut into
slices by the last two context bytes, so that one task holds the whole part of the
trie below these two bytes for all chunks. It prices every gram once, and each
chunk gets back the prices of its own grams. Neither the trie nor the texts ever
have to fit into one task, and what is exchanged grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.ppm import ORDER, build_contexts, byte_grams, find, gram_costs, shorten, summed
from orderlens.llm.storing import stored
from orderlens.llm.textbytes import WordBlock, as_bytes, mix64, text_blocks

CHUNK_BYTES = 16 << 20
GRAMS, WORDS = 0, 1

_PAD = b"\n" * ORDER
_NO_KEYS, _NO_COUNTS = np.zeros(0, np.uint64), np.zeros(0, np.int64)
_CHUNK_SCHEMA = ("chunk long, doc_ids array<long>, trained array<boolean>, sizes array<long>, text binary, "
                 "tokens long, documents long, pairs array<int>, pair_counts array<long>, "
                 "slice int, kind int, keys binary, counts binary")


def plain_text(text: bytes) -> bytes:
    """Lower-case A-Z, one space between words and a line feed as the end."""
    return b" ".join(text.lower().split()) + b"\n"


def text_grams(texts: list[bytes]) -> np.ndarray:
    """Grams of all bytes of some texts; every text starts after line feeds."""
    data = np.frombuffer(b"".join(part for t in texts for part in (_PAD, t)), np.uint8)
    own = np.ones(len(data), bool)
    starts = np.cumsum([0, *(len(t) + ORDER for t in texts[:-1])])
    own[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return byte_grams(data)[own[ORDER:]]


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, "<u8"), dtype=np.uint64)


def _slice_of(keys: np.ndarray, kind: int, slices: int) -> np.ndarray:
    latest = keys >> np.uint64(8 * (ORDER - 1)) if kind == GRAMS else keys
    return (mix64(latest) % np.uint64(slices)).astype(np.int64)


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return summed(np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts]))


def corpus_chunks(docs: DataFrame, slices: int) -> DataFrame:
    """One row per chunk with its plain texts, and one per chunk, kind and slice with counted keys.

    ``docs`` has ``doc_id``, ``text`` and ``trained``. Keys of texts that are not
    trained on have count 0.
    """
    schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("trained", pa.list_(pa.bool_())),
                        ("sizes", pa.list_(pa.int64())), ("text", pa.binary()), ("tokens", pa.int64()), ("documents", pa.int64()),
                        ("pairs", pa.list_(pa.int32())), ("pair_counts", pa.list_(pa.int64())),
                        ("slice", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])

    def rows(chunk: int, ids: list[int], trained: list[bool], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        counted, tokens = {GRAMS: (_NO_KEYS, _NO_COUNTS), WORDS: (_NO_KEYS, _NO_COUNTS)}, 0
        for first, last in text_blocks(texts):
            for learn in (True, False):
                block = [t for t, own in zip(texts[first:last], trained[first:last]) if own == learn]
                if block:
                    words = WordBlock(block).hashes
                    tokens += len(words) * learn
                    for kind, keys in ((GRAMS, text_grams(block)), (WORDS, words)):
                        keys, n = np.unique(keys, return_counts=True)
                        counted[kind] = _counted([counted[kind], (keys, n * learn)])
        grams, n = counted[GRAMS]
        pairs, pair_counts = summed(shorten(grams, ORDER, 1), n)
        record = {"chunk": chunk, "doc_ids": ids, "trained": trained, "sizes": [len(t) for t in texts], "text": b"".join(texts),
                  "tokens": tokens + sum(trained), "documents": sum(trained), "pairs": pairs, "pair_counts": pair_counts}
        yield pa.RecordBatch.from_pylist([record], schema)
        for kind, (keys, n) in ((GRAMS, (grams, n)), (WORDS, counted[WORDS])):
            where = _slice_of(keys, kind, slices)
            order = np.argsort(where, kind="stable")
            bounds = np.searchsorted(where[order], np.arange(slices + 1))
            yield pa.RecordBatch.from_pylist([
                {"chunk": chunk, "slice": s, "kind": kind, "keys": _pack(keys[order[a:b]]), "counts": n[order[a:b]].astype("<i4").tobytes()}
                for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a], schema)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = TaskContext.get().partitionId() << 32, 0
        ids, trained, texts = [], [], []
        for batch in batches:
            for doc_id, own, text in zip(batch["doc_id"].to_pylist(), batch["trained"].to_pylist(), as_bytes(batch["text"])):
                text = plain_text(text)
                if ids and size + len(text) > CHUNK_BYTES:
                    yield from rows(chunk, ids, trained, texts)
                    chunk, size, ids, trained, texts = chunk + 1, 0, [], [], []
                ids.append(doc_id), trained.append(bool(own)), texts.append(text)
                size += len(text)
        if ids:
            yield from rows(chunk, ids, trained, texts)

    return docs.select("doc_id", "trained", "text").mapInArrow(chunks, _CHUNK_SCHEMA)


def priced_keys(counted: DataFrame, pairs: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """For every chunk the log10 probabilities of its grams and the corpus counts of its words.

    ``pairs`` are the counted grams with one context byte (at most 65,536); the
    longer contexts come from the slice. ``new_words`` adds up to the number of
    different words trained on.
    """
    start = build_contexts(*pairs, 1)

    def price(group: pa.Table) -> pa.Table:
        out = []
        for kind in (GRAMS, WORDS):
            own = group.filter(pa.compute.equal(group["kind"], kind))
            if not len(own):
                continue
            chunk_keys = [_unpack(k) for k in own["keys"].to_pylist()]
            keys, counts = _counted([(k, np.frombuffer(n, "<i4").astype(np.int64)) for k, n in zip(chunk_keys, own["counts"].to_pylist())])
            learned = counts > 0
            if kind == GRAMS:
                values = gram_costs(keys, build_contexts(keys[learned], counts[learned], ORDER, start)).astype("<f4")
            else:
                values = counts.astype("<i8")
            new = int(learned.sum()) if kind == WORDS else 0
            for i, (chunk, k) in enumerate(zip(own["chunk"].to_pylist(), chunk_keys)):
                out.append({"chunk": chunk, "kind": kind, "keys": _pack(k), "prices": values[find(keys, k)[0]].tobytes(),
                            "new_words": 0 if i else new})
        return pa.Table.from_pylist(out, pa.schema([("chunk", pa.int64()), ("kind", pa.int32()), ("keys", pa.binary()),
                                                    ("prices", pa.binary()), ("new_words", pa.int64())]))

    return counted.groupBy("slice").applyInArrow(price, "chunk long, kind int, keys binary, prices binary, new_words long")


def score_corpus(docs: DataFrame, trained: Column) -> DataFrame:
    """Log10 probability of every text under a byte model learned from the documents where ``trained`` holds.

    A text is read in lower case (A-Z) with one space between words and an end.
    Returns ``doc_id``, ``trained``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that were trained on), ``train_tokens``, ``base_score`` (a smoothed
    word-frequency model, for comparison) and ``score``. Null texts count as
    empty, and a null condition as false. Repeated rows are scored and learned as
    often as they occur. Texts are never cut.
    """
    docs = docs.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("trained"))
    tasks = docs.select(F.spark_partition_id()).distinct().count()
    chunks = stored(corpus_chunks(docs, slices=min(max(64, 4 * tasks), 1 << 16)), "corpus-chunks")
    texts = chunks.where("text is not null")
    # At most 256 x 256 pairs of bytes, and one row of totals.
    pairs = (texts.select(F.inline(F.arrays_zip("pairs", "pair_counts"))).groupBy("pairs")
             .agg(F.sum("pair_counts").alias("n")).orderBy("pairs").toPandas())
    known = pairs[pairs["n"] > 0]
    totals = texts.agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents")).first()
    n_tokens, ends = totals["tokens"] or 0, totals["documents"] or 0
    prices = stored(priced_keys(chunks.where("slice is not null").select("slice", "kind", "chunk", "keys", "counts"),
                                (known["pairs"].to_numpy(np.uint64), known["n"].to_numpy(np.int64))), "priced-keys")
    distinct = (prices.agg(F.sum("new_words").alias("n")).first()["n"] or 0) + (ends > 0)

    def table(prices: pa.Table, kind: int, dtype: str) -> tuple[np.ndarray, np.ndarray]:
        own = prices.filter(pa.compute.equal(prices["kind"], kind))
        keys = np.concatenate([np.zeros(0, np.uint64), *map(_unpack, own["keys"].to_pylist())])
        values = np.concatenate([np.zeros(0, dtype), *(np.frombuffer(v, dtype) for v in own["prices"].to_pylist())])
        order = np.argsort(keys)
        return keys[order], values[order]

    def by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.append(0.0, np.cumsum(values, dtype=np.float64))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def score(texts: pa.Table, prices: pa.Table) -> pa.Table:
        grams, words = table(prices, GRAMS, "<f4"), table(prices, WORDS, "<i8")
        scale = n_tokens + 0.5 * (distinct + 1)
        out = []
        for row in range(len(texts)):
            sizes = np.array(texts["sizes"][row].as_py(), np.int64)
            data, ends_at = texts["text"][row].as_py(), np.cumsum(sizes)
            own = [data[b - n:b] for n, b in zip(sizes.tolist(), ends_at.tolist())]
            columns = []
            for first, last in text_blocks(own):
                block = WordBlock(own[first:last])
                counts = words[1][find(words[0], block.hashes)[0]] if len(block.hashes) else np.zeros(0)
                costs = grams[1][find(grams[0], text_grams(own[first:last]))[0]]
                columns.append((np.diff(block.bounds) + 1, by_text(counts > 0, block.bounds) + (ends > 0),
                                by_text(np.log10((counts + 0.5) / scale), block.bounds) + np.log10((ends + 0.5) / scale),
                                by_text(costs, np.append(0, np.cumsum(sizes[first:last])))))
            n, known, base, scores = (np.concatenate(c) for c in zip(*columns))
            out.append(pa.table({
                "doc_id": texts["doc_ids"][row].values, "trained": texts["trained"][row].values, "n_tokens": n.astype(np.int64),
                "n_known": known.astype(np.int64), "train_tokens": np.full(len(n), n_tokens, np.int64),
                "base_score": base, "score": scores}))
        return pa.concat_tables(out) if out else _NO_SCORES

    return (texts.select("chunk", "doc_ids", "trained", "sizes", "text").groupBy("chunk")
            .cogroup(prices.select("chunk", "kind", "keys", "prices").groupBy("chunk")).applyInArrow(
                score, "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


_NO_SCORES = pa.table({
    "doc_id": pa.array([], pa.int64()), "trained": pa.array([], pa.bool_()), "n_tokens": pa.array([], pa.int64()),
    "n_known": pa.array([], pa.int64()), "train_tokens": pa.array([], pa.int64()), "base_score": pa.array([], pa.float64()),
    "score": pa.array([], pa.float64())})
