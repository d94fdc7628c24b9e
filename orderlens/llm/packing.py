"""Packing tokenised documents into fixed-length training sequences.

Shortest-pack-first histogram packing: documents are cut into pieces of at most
one sequence, the pieces are counted per length, and the lengths are placed
longest first, each into the emptiest packs that still take it. This works on
patterns (which lengths share a sequence, and how many such sequences there
are), so its cost depends on the sequence length and not on the corpus. The
patterns are then joined back to the pieces by their rank among the pieces of
equal length.

Where the order of the documents matters, ``pack_in_order`` packs one stretch of
them after the other in the same way, so that the sequences follow that order.
"""

from __future__ import annotations

import base64
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storing import BROADCAST_ROWS, stored

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ids that are packed together where documents keep their order: about 4,000 sequences of 1,024.
STRETCH_IDS = 1 << 22

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids array<int>, part int, nth long"


@cache
def byte_tokenizer(rank_file: str):
    """A tiktoken encoding for a file of base64 tokens and their ranks. Special tokens are ordinary text."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_blocks(batches: Iterator[pa.RecordBatch], rank_file: str, end_id: int, least: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Lists of (``doc_id``, ids) in the order of the rows, each of ``least`` ids or little more; the last may be shorter."""
    encode = byte_tokenizer(rank_file).encode_ordinary
    waiting, size = [], 0
    for rows in batches:
        for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1)):
            ids = encode(text.as_py() or "")
            ids.append(end_id)
            waiting.append((doc_id, np.array(ids, np.int32)))
            size += len(ids)
            if size >= least:
                yield waiting
                waiting, size = [], 0
    if waiting:
        yield waiting


def cut_documents(docs: list[tuple[int, np.ndarray]], max_length: int) -> dict[str, np.ndarray | pa.Array]:
    """Columns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` of the documents' pieces."""
    rows = [(doc, at, min(max_length, len(ids) - at), len(ids))
            for doc, ids in docs for at in range(0, len(ids), max_length)]
    columns = dict(zip(("doc_id", "start", "length", "doc_tokens"), (np.array(c, np.int64) for c in zip(*rows))))
    return columns | {"ids": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(columns["length"])), pa.int32()),
                                                      pa.array(np.concatenate([ids for _, ids in docs])))}


def token_pieces(docs: DataFrame, rank_file: str, max_length: int, end_id: int) -> DataFrame:
    """Tokenise every document and cut it into pieces of at most ``max_length`` ids.

    ``part`` is the task that made the piece and ``nth`` counts the task's
    pieces of equal length. Both are only stable once the result is stored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen: Counter = Counter()
        for block in token_blocks(batches, rank_file, end_id, 1_000_000):
            pieces = cut_documents(block, max_length)
            nth = np.empty(len(pieces["length"]), np.int64)
            for i, n in enumerate(pieces["length"].tolist()):
                nth[i] = seen[n]
                seen[n] += 1
            yield pa.RecordBatch.from_pydict(pieces | {"part": np.full(len(nth), part, np.int32), "nth": nth})

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_lengths(counts: dict[int, int], max_length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths that share a sequence, number of such sequences) for a histogram of lengths."""
    packs: dict[int, Counter] = defaultdict(Counter)  # free ids -> pattern -> sequences
    for length in sorted(counts, reverse=True):
        left = counts[length]
        placed: list[tuple[int, tuple[int, ...], int]] = []
        for free in sorted((f for f in packs if f >= length), reverse=True):
            for pattern in list(packs[free]):
                if not left:
                    break
                n = min(left, packs[free][pattern])
                packs[free][pattern] -= n
                if not packs[free][pattern]:
                    del packs[free][pattern]
                left -= n
                # A pack that got one piece may take more of the same length.
                more = min(left // n, (free - length) // length) if n else 0
                placed.append((free - length * (1 + more), pattern + (length,) * (1 + more), n))
                left -= n * more
        if left:
            each = max_length // length
            if left >= each:
                placed.append((max_length - each * length, (length,) * each, left // each))
            if left % each:
                placed.append((max_length - left % each * length, (length,) * (left % each), 1))
        for free, pattern, n in placed:
            packs[free][pattern] += n
    return [(pattern, n) for free in sorted(packs) for pattern, n in sorted(packs[free].items())]


def pattern_slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, ranks, first sequence, offset) of every run of equal slots."""
    slots, used, sequence = [], Counter(), 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, used[length], n, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return slots


def pack_documents(docs: DataFrame, rank_file: str, max_length: int = 1024, end_id: int = 0) -> DataFrame:
    """Place every token of ``docs`` (``doc_id``, ``text``) in a sequence of at most ``max_length`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens``, ``ids``, ``sequence_id``
    and ``offset`` in the sequence. Each document ends with ``end_id``, so a
    null or empty text is one piece of one id. Repeated rows are packed as
    often as they occur; other columns are ignored. No rows give no rows.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, rank_file, max_length, end_id), "token-pieces")
    per_part = stored(pieces.groupBy("length", "part").count(), "piece-counts")
    totals = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    if per_part.count() <= BROADCAST_ROWS:
        firsts = F.broadcast(firsts)
    slots = spark.createDataFrame(pattern_slots(pack_lengths(totals, max_length)),
                                  "length long, first_rank long, ranks long, first_sequence long, offset long")
    rank = F.col("before") + F.col("nth") - F.col("first_rank")
    # The slot table depends on max_length only: a few rows per length.
    placed = pieces.join(firsts, ["length", "part"]).join(F.broadcast(slots), "length")
    return placed.where((rank >= 0) & (rank < F.col("ranks"))).select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("first_sequence") + rank).alias("sequence_id"), "offset")


def pack_stretch(lengths: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece; sequences are numbered by their earliest piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_length = np.argsort(lengths, kind="stable")
    first = np.searchsorted(lengths[by_length], np.arange(max_length + 1))
    for length, rank, n, number, at in pattern_slots(pack_lengths(Counter(lengths.tolist()), max_length)):
        own = by_length[first[length] + rank:first[length] + rank + n]
        sequence[own], offset[own] = np.arange(number, number + n), at
    _, earliest = np.unique(sequence, return_index=True)
    return np.argsort(np.argsort(earliest))[sequence], offset


def pack_in_order(docs: DataFrame, rank_file: str, order: list[Column], max_length: int = 1024, end_id: int = 0) -> DataFrame:
    """Like ``pack_documents``, with ``sequence_id`` following the order of the documents by the columns ``order``.

    A sequence only holds pieces of one stretch of about ``STRETCH_IDS`` ids, so
    any longer run of sequences has the same documents as that run of the order.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for block in token_blocks(batches, rank_file, end_id, STRETCH_IDS):
            pieces = cut_documents(block, max_length)
            sequence, offset = pack_stretch(pieces["length"], max_length)
            rows = pa.RecordBatch.from_pydict(pieces | {
                "part": np.full(len(sequence), part, np.int32), "nth": before + sequence, "offset": offset})
            before += int(sequence.max()) + 1
            for first in range(0, len(rows), 1000):
                yield rows.slice(first, 1000)

    packed = stored(docs.orderBy(*order).select("doc_id", "text").mapInArrow(pack, f"{PIECE_SCHEMA}, offset long"), "packed-pieces")
    # One row per task reaches the driver.
    sizes = sorted(packed.groupBy("part").agg(F.max("nth") + 1).collect())
    firsts = docs.sparkSession.createDataFrame(
        [(part, first) for (part, _), first in zip(sizes, accumulate((n for _, n in sizes), initial=0))], "part int, first long")
    return packed.join(F.broadcast(firsts), "part").select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("first") + F.col("nth")).alias("sequence_id"), "offset")


def sequence_ids(pieces: DataFrame) -> DataFrame:
    """One row per packed sequence with its ids in order (``sequence_id``, ``ids``)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
