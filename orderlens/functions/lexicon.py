"""Keyword tagging against ordered lexicons.

A lexicon is a short, ordered keyword list (a configuration table, not data
that grows with orders), so it is inlined into the expression as an array
literal and matched with higher-order functions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHERS = "others"


def lexicon_keywords(lexicon_terms: DataFrame, lexicon: str) -> list[str]:
    """Keywords of one lexicon in priority order, each kept at its first priority."""
    rows = (
        lexicon_terms.where(F.col("lexicon") == lexicon)
        .groupBy("keyword").agg(F.min("priority").alias("priority"))
        .orderBy("priority", "keyword")
        .collect()
    )
    return [r["keyword"] for r in rows]


def _keyword_array(keywords: Sequence[str]) -> Column:
    if not keywords:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(k) for k in keywords])


def first_match(text: Column, keywords: Sequence[str], default: str = OTHERS) -> Column:
    """First keyword, in lexicon order, that is a substring of ``text`` (a CASE chain)."""
    expr = None
    for k in keywords:
        cond = F.coalesce(F.instr(text, F.lit(k)) > 0, F.lit(False))
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def all_matches(text: Column, keywords: Sequence[str]) -> Column:
    """Every keyword, in lexicon order, that is a substring of ``text``."""
    return F.filter(_keyword_array(keywords), lambda k: F.coalesce(F.instr(text, k) > 0, F.lit(False)))
