"""Benchmark passages inside documents, by a prefix-filtered join of word runs.

A window is a stretch of consecutive words of a benchmark item. A document that
holds a window holds all of its five-word runs, so it is enough to look for one of
them. Runs are ordered by how often they occur in the documents, and each window
is looked up by its rarest run only. What is found must leave room for the whole
window in the document, and the runs at both ends of the window, which cover all its
words, must stand at their places. All of it runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storing import small_side, stored

WINDOW_WORDS = 10
RUN_WORDS = 5

#: ASCII characters that are neither digits nor lower-case letters; all others belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Runs of benchmark items that are sent to all tasks at once, about 100 bytes each. More take further passes.
PASS_RUNS = 500_000


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def plain_words(text: str) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), SEPARATORS), "")


def run_hashes(words: Column, width: int) -> Column:
    """A number for the ``width`` words from each word on; the last ones cover fewer words."""
    return _let(F.transform(words, lambda w: F.xxhash64(w)),
                lambda h: F.transform(h, lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, width)])))


def item_runs(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``item_id``, ``length`` of its windows, ``width`` of its runs, and the ``runs`` from each word on with their words.

    An item shorter than a window is one window, and one shorter than a run is one run.
    """
    whole = items.where("item_id IS NOT NULL").select("item_id", plain_words("text").alias("words")).where("size(words) > 0").distinct()
    count, width = F.size("words"), F.least(F.size("words"), F.lit(RUN_WORDS))
    hashes = reduce(lambda longer, k: F.when(count == k, run_hashes(F.col("words"), k)).otherwise(longer),
                    range(1, RUN_WORDS), run_hashes(F.col("words"), RUN_WORDS))
    return whole.select("item_id", F.least(count, F.lit(window)).alias("length"), width.alias("width"), F.transform(
        F.slice(hashes, 1, count - width + 1), lambda run, i: F.struct(run.alias("run"), F.slice("words", i + 1, width).alias("words"))).alias("runs"))


def find_runs(docs: DataFrame, runs: DataFrame, widths: list[int]) -> DataFrame:
    """Where the given ``runs`` (``run``, ``words``) stand in the documents: ``doc``, ``n_words``, ``at``, ``run``.

    Each document also has a row for its start, whose ``run`` is null if none stands there.
    """
    held = _let(plain_words("text"), lambda w: F.struct(w.alias("words"), F.concat(*[run_hashes(w, k) for k in widths]).alias("runs")))
    every = (docs.select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("doc"), held.alias("held"))
             .select("doc", "held.words", F.posexplode_outer("held.runs").alias("nth", "run")))
    known = runs.select(F.col("run").alias("known"), F.col("words").alias("known_words"))
    at = F.col("nth") % F.size("words")
    same = F.coalesce(F.slice("words", at + 1, F.size("known_words")) == F.col("known_words"), F.lit(False))
    return every.join(F.broadcast(known), F.col("run") == F.col("known"), "left").where(same | (F.coalesce("nth", F.lit(0)) == 0)).select(
        "doc", F.size("words").alias("n_words"), at.alias("at"), F.when(same, F.col("run")).alias("run"))


def _all_places(docs: DataFrame, runs: DataFrame, widths: list[int]) -> DataFrame:
    passes = max(1, -(-runs.count() // PASS_RUNS))
    return reduce(DataFrame.union, [find_runs(docs, runs.where(F.pmod("run", F.lit(passes)) == n), widths) for n in range(passes)])


def rarest_runs(windows: DataFrame, places: DataFrame) -> DataFrame:
    """``windows`` whose runs all occur in the documents, each with its rarest ``run`` and that run's ``offset``."""
    counts = stored(places.groupBy(F.col("run").alias("known")).count(), "benchmark-run-counts")
    order = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "run", "offset")
    return (windows.select("*", F.posexplode("runs").alias("offset", "run"))
            .join(small_side(counts), F.col("run") == F.col("known"), "left")
            .groupBy(*windows.columns).agg(F.min(order).alias("rarest")).where("rarest.count > 0")
            .select(*windows.columns, "rarest.run", "rarest.offset"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where documents hold passages of benchmark items.

    Returns ``doc_id``, ``n_words``, ``spans`` (``start`` and ``end`` of every window
    found, in words from 0, the end exclusive, in order) and ``items`` (the ids as text,
    sorted) once for every different pair of ``doc_id`` and ``text``. Null and empty
    texts have no words. Items without an id or without words are ignored; texts with
    the same id count as one item. Other columns play no part.
    """
    runs = stored(item_runs(items, window), "benchmark-items")
    known = stored(runs.select(F.explode("runs").alias("r")).select("r.*").distinct(), "benchmark-runs")
    widths = sorted({RUN_WORDS, *(r.width for r in runs.select("width").distinct().collect())})
    found = stored(_all_places(docs, known, widths), "benchmark-run-places")
    places = found.where("run IS NOT NULL").select("doc", "n_words", "at", "run")

    per_window = F.col("length") - F.col("width") + 1
    windows = runs.select("item_id", "length", "width", F.explode(F.sequence(F.lit(1), F.size("runs") - per_window + 1)).alias("from"), "runs").select(
        "item_id", "length", "width", F.slice("runs.run", F.col("from"), per_window).alias("runs")).distinct()
    prefixes = stored(rarest_runs(windows, places), "benchmark-prefixes")
    start = F.col("at") - F.col("offset")
    candidates = places.join(small_side(prefixes), "run").where((start >= 0) & (start + F.col("length") <= F.col("n_words"))).select(
        "doc", "n_words", "item_id", start.alias("start"), (start + F.col("length")).alias("end"),
        F.element_at("runs", 1).alias("first"), (start + F.col("length") - F.col("width")).alias("last_at"), F.element_at("runs", -1).alias("last"))
    ends = places.select(F.col("doc").alias("in"), F.col("at").alias("place"), F.col("run").alias("held"))
    for at, run in (("start", "first"), ("last_at", "last")):
        candidates = candidates.join(ends, (F.col("doc") == F.col("in")) & (F.col(at) == F.col("place")) & (F.col(run) == F.col("held")), "left_semi")

    kind = "struct<start: int, end: int>"
    rows = candidates.select("doc", "n_words", F.struct("start", "end").cast(kind).alias("span"), F.col("item_id").cast("string").alias("item")).union(
        found.select("doc", "n_words", F.lit(None).cast(kind), F.lit(None).cast("string")))
    return rows.groupBy("doc").agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
                                   F.sort_array(F.collect_set("item")).alias("items")).select("doc.doc_id", "n_words", "spans", "items")


def covered_words(spans: Column) -> Column:
    """Words inside at least one of the sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda so_far, x: F.struct(
        (so_far.words + F.greatest(x.end - F.greatest(x.start, so_far.end), F.lit(0))).alias("words"),
        F.greatest(x.end, so_far.end).alias("end")), lambda so_far: so_far.words)
