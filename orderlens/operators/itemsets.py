"""Frequent itemsets and association rules per scope.

Itemsets grow level by level, for all scopes together: equal baskets are counted
once, every frequent itemset inside a basket is extended by each later item of it, and
the new itemsets are counted and compared with their scope's exact threshold. An
itemset is frequent when ``freq >= min_support * N`` in exact arithmetic.

Rules split every frequent itemset into all pairs of non-empty sides, with
multi-item consequents, and look both sides up in the itemset table.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import top_k
from orderlens.sources.tables import stored


def scope_thresholds(counted: DataFrame, min_support: float) -> DataFrame:
    """``baskets`` per scope (empty ones included) and the smallest ``needed`` count with that support, exactly."""
    share = Fraction(str(min_support))
    totals = counted.groupBy("shop").agg(F.sum("times").alias("baskets"))
    return totals.withColumn("needed", F.greatest(F.expr(f"(baskets * {share.numerator}L + {share.denominator - 1}L) div {share.denominator}L"), F.lit(1)))


def frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """All itemsets with support >= ``min_support`` per scope, of any size.

    ``baskets`` has ``shop`` (the scope) and ``items`` (distinct items). Returns
    (shop, items sorted, freq, support, baskets), where ``baskets`` is the scope's
    basket count N. The number of jobs follows the size of the largest itemset, not
    the number of scopes. The result is a stored table.
    """
    counted = stored(baskets.groupBy("shop", F.array_sort("items").alias("items")).agg(F.count("*").alias("times")), "distinct-baskets")
    thresholds = stored(scope_thresholds(counted, min_support), "scope-thresholds")

    def frequent(held: DataFrame) -> DataFrame:
        sets = held.groupBy("shop", "found").agg(F.sum("times").alias("freq"))
        return stored(sets.join(thresholds, "shop").where("freq >= needed").select(
            "shop", F.col("found").alias("items"), "freq", (F.col("freq") / F.col("baskets")).alias("support"), "baskets"), "frequent-itemsets")

    single = counted.select("shop", "items", "times", F.explode("items").alias("item"))
    levels = [frequent(single.select("shop", F.array("item").alias("found"), "times"))]
    # Only frequent items matter from here on, which makes more baskets equal.
    known = levels[0].select("shop", F.col("items")[0].alias("item"))
    reduced = single.join(known, ["shop", "item"]).groupBy("shop", "items").agg(F.sort_array(F.collect_list("item")).alias("left"), F.first("times").alias("times"))
    held = reduced.where("size(left) > 1").groupBy("shop", "left").agg(F.sum("times").alias("times")).select(
        "shop", "times", F.array().cast("array<string>").alias("found"), "left")
    held = _extended(held)
    while True:
        held = stored(_extended(held), "extended-itemsets")
        level = frequent(held)
        if level.isEmpty():
            return reduce(DataFrame.union, levels)
        levels.append(level)
        held = held.where("size(left) > 0").join(level.select("shop", F.col("items").alias("found")), ["shop", "found"], "left_semi")


def _extended(held: DataFrame) -> DataFrame:
    """Each itemset ``found`` in a basket with one more item of those ``left``, which all come after it."""
    return held.select("shop", "times", "found", "left", F.posexplode("left").alias("at", "item")).select(
        "shop", "times", F.concat("found", F.array("item")).alias("found"), F.slice("left", F.col("at") + 2, F.size("left")).alias("left"))


def top_itemsets(itemsets: DataFrame, k: int = 10) -> DataFrame:
    """Highest-support itemsets per scope; ties by sorted items, a prefix first."""
    ranked = top_k(itemsets, ["shop"], [F.desc("freq"), F.asc("items")], k)
    return ranked.select("shop", F.col("rank").cast("int"), "items", "support")


def itemsets_of_size(itemsets: DataFrame, n: int) -> DataFrame:
    """Frequent itemsets with exactly ``n`` items, with their size."""
    return itemsets.where(F.size("items") == n).withColumn("size", F.size("items").cast("int"))


def association_rules(itemsets: DataFrame) -> DataFrame:
    """Every rule A -> B from a frequent itemset S = A + B with both sides non-empty.

    Returns support, confidence, lift, leverage and conviction, plus the
    three counts for exact threshold tests.
    """
    multi = itemsets.where(F.size("items") >= 2).select(
        "shop", "items", F.col("freq").alias("c_s"), F.col("baskets").alias("n"))
    # Bit masks 1 .. 2^n - 2 pick every proper, non-empty antecedent of an n-itemset.
    masks = multi.withColumn("mask", F.explode(F.expr("sequence(1L, (1L << size(items)) - 2L)")))
    split = masks.select(
        "shop", "c_s", "n",
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequent"),
    )
    counts = itemsets.select("shop", "items", "freq")
    a = counts.select("shop", F.col("items").alias("antecedent"), F.col("freq").alias("c_a"))
    b = counts.select("shop", F.col("items").alias("consequent"), F.col("freq").alias("c_b"))
    rules = split.join(a, ["shop", "antecedent"]).join(b, ["shop", "consequent"])
    n = F.col("n").cast("double")
    support = F.col("c_s") / n
    confidence = F.col("c_s") / F.col("c_a")
    s_a, s_b = F.col("c_a") / n, F.col("c_b") / n
    lift = (F.col("c_s") * n) / (F.col("c_a").cast("double") * F.col("c_b").cast("double"))
    return rules.select(
        "shop", "antecedent", "consequent",
        support.alias("support"), confidence.alias("confidence"), lift.alias("lift"),
        (support - s_a * s_b).alias("leverage"),
        F.when(F.col("c_s") == F.col("c_a"), F.lit(None).cast("double"))
        .otherwise((F.lit(1.0) - s_b) / (F.lit(1.0) - confidence)).alias("conviction"),
        "c_s", "c_a", "c_b", "n",
    )


def lift_at_least(rules: DataFrame, threshold: float) -> DataFrame:
    """Rules with lift >= threshold, compared exactly as c(S)*N >= t*c(A)*c(B)."""
    t = Fraction(str(threshold))
    left = F.col("c_s").cast("decimal(38,0)") * F.col("n").cast("decimal(38,0)") * F.lit(t.denominator).cast("decimal(38,0)")
    right = F.col("c_a").cast("decimal(38,0)") * F.col("c_b").cast("decimal(38,0)") * F.lit(t.numerator).cast("decimal(38,0)")
    return rules.where(left >= right)


def confidence_at_least(rules: DataFrame, threshold: float) -> DataFrame:
    """Rules with confidence >= threshold, compared exactly as c(S) >= t*c(A)."""
    t = Fraction(str(threshold))
    left = F.col("c_s").cast("decimal(38,0)") * F.lit(t.denominator).cast("decimal(38,0)")
    right = F.col("c_a").cast("decimal(38,0)") * F.lit(t.numerator).cast("decimal(38,0)")
    return rules.where(left >= right)
