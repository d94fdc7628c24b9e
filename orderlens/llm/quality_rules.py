"""Quality rules whose thresholds follow each language and source.

Every document gets a few ratios (word length, symbols, repeated lines and
repeated wording). Quantile sketches of the ratios, kept per language and source
and merged per language, give the range that is normal in a source; a document far
outside it is rejected. All of it runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storing import small_side, stored

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r" \x09-\x0D"
SYMBOLS = r"#*$%&|<>"

#: Ratio -> share of documents on either side that may be odd and don't count for the normal range.
SIGNALS = {"word_length": 0.1, "symbol_share": 0.1, "repeat_line_share": 0.04, "repeat_word_share": 0.05}

#: Share -> what it is a share of. This many symbols, lines or words more than normal are no evidence yet.
SHARE_OF = {"symbol_share": "word_chars", "repeat_line_share": "n_lines", "repeat_word_share": "n_words"}
CHANCE = 5

#: A source with this many documents has its range widened by as much again as is normal in its language.
FEW_DOCUMENTS = 20


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _with_next(items: Column) -> Column:
    """Each element of an array with the one after it, as structs ``a`` and ``b``; ``b`` is null at the end."""
    return F.arrays_zip(items.alias("a"), F.slice(items, 2, F.size(items)).alias("b"))


def _repeated_words(words: Column) -> Column:
    """Words inside a run of three words that occurs at least twice in the text."""
    def runs(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.size(w) - 2), lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)))

    def places(runs: Column) -> Column:
        ordered = F.sort_array(F.arrays_zip(runs.alias("run"), F.sequence(F.lit(0), F.size(runs) - 1).alias("at")))
        same = F.filter(_let(ordered, _with_next), lambda x: x.a.run == x.b.run)
        return F.sort_array(F.array_distinct(F.flatten(F.transform(same, lambda x: F.array(x.a["at"], x.b["at"])))))

    def covered(places: Column) -> Column:
        return F.aggregate(_with_next(places), F.lit(0).cast("long"),
                           lambda n, x: n + F.coalesce(F.least(x.b - x.a, F.lit(3)), F.lit(3)))

    # Most texts repeat nothing, which a set of the runs shows without sorting them with their places.
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(_let(runs(words), lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(_let(places(r), covered))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol and repetition counts of the whole text (null: no words).

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word runs that occur twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    counts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    return (
        docs.withColumn("_counts", counts)
        .withColumns({
            "n_words": F.col("_counts.n_words"),
            "word_chars": F.col("_counts.word_chars"),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_lines": F.size(lines).cast("long"),
            "n_repeat_words": F.col("_counts.n_repeat_words"),
        }).drop("_counts"))


def with_signals(stats: DataFrame) -> DataFrame:
    """Adds the ratios named in ``SIGNALS``; they are null where a document has no words."""
    return stats.withColumns({
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "repeat_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeat_word_share": F.try_divide("n_repeat_words", "n_words"),
    })


def signal_ranges(stats: DataFrame, reach: float = 3.0) -> DataFrame:
    """Normal range of every ratio per language and source: ``lang``, ``source``, ``<ratio>_low``, ``<ratio>_high``.

    The range goes from the median ``reach`` times as far as the outer quantile on either
    side. The smaller a source, the more the distances of its language are added.
    """
    sketches = stored(
        with_signals(stats).groupBy("lang", "source")
        .agg(F.count("*").alias("documents"), *[F.kll_sketch_agg_double(s).alias(s) for s in SIGNALS]), "ratio-sketches")
    by_language = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(s).alias(f"{s}_all") for s in SIGNALS])
    both = sketches.join(by_language.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))

    def quantiles(name: str, tail: float) -> list[Column]:
        return [F.when(F.kll_sketch_get_n_double(name) > 0, F.kll_sketch_get_quantile_double(name, F.lit(q))) for q in (tail, 0.5, 1 - tail)]

    def limits(name: str) -> list[Column]:
        low, middle, high = quantiles(name, SIGNALS[name])
        all_low, all_middle, all_high = quantiles(f"{name}_all", SIGNALS[name])
        more = F.lit(FEW_DOCUMENTS) / F.col("documents")
        return [(middle - reach * (middle - low + more * (all_middle - all_low))).alias(f"{name}_low"),
                (middle + reach * (high - middle + more * (all_high - all_middle))).alias(f"{name}_high")]

    return both.select("lang", "source", *[c for name in SIGNALS for c in limits(name)])


def _is_normal(name: str) -> Column:
    chance = F.coalesce(F.try_divide(F.lit(CHANCE), F.col(SHARE_OF[name])), F.lit(0)) if name in SHARE_OF else F.lit(0)
    return F.coalesce(F.col(name).between(F.col(f"{name}_low") - chance, F.col(f"{name}_high") + chance), F.lit(True))


def judge_quality(docs: DataFrame, reach: float = 3.0) -> DataFrame:
    """``docs`` with the counts of ``text_statistics``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and texts more than half
    of whose words are repeated wording; these are never kept. Others are kept
    unless a ratio lies outside the range of their language and source. Null
    languages and sources form groups of their own. Repeated rows are judged
    alike and all returned; existing columns of the added names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]
    docs = docs.drop(*added, "base_failed", "kept")
    # The documents travel as one column, so theirs can have any names.
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text", "lang", "source")
    stats = stored(text_statistics(whole).drop("text"), "text-statistics")
    ranges = stored(signal_ranges(stats, reach), "ratio-ranges").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    inside = reduce(Column.__and__, map(_is_normal, SIGNALS))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    joined = with_signals(stats).join(
        small_side(ranges), F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select("document.*", *added, base_failed.alias("base_failed"), (~base_failed & inside).alias("kept"))
