"""Recency / frequency / revenue value segments with one-dimensional k-means.

Every (scope, feature) group is clustered at the same time. Customers are first
counted per value, and values are added up in blocks of a fixed width. A cluster is a
stretch of sorted values, so a step needs the sums of whole blocks and a look into
the few blocks in which a stretch ends. Only block sums and blocks around such ends
reach the driver; a block never holds more than ``BLOCK_VALUES`` different values.

Start centres are the distinct values at the 1/8, 3/8, 5/8 and 7/8 discrete
percentiles; equal starts merge, so fewer distinct values give fewer clusters. Each
step assigns values to the nearest centre (ties to the lower one) and moves centres
to their members' exact mean until nothing changes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.customers import customer_profile, customer_summary
from orderlens.sources.tables import stored

FEATURES = ("recency", "frequency", "revenue")
START_EIGHTHS = (1, 3, 5, 7)
# Features where a lower value is better and the ranks run the other way.
DESCENDING_FEATURES = ("recency",)
SEGMENT_BANDS = ((2, "Low-Value"), (5, "Mid-Value"), (9, "High-Value"))
VALUE_TYPE = "decimal(20,2)"

# Width of a block in hundredths, the smallest step between two values.
BLOCK_VALUES = 1024
# Different values loaded on either side of a block, since ends of clusters move a little at each step.
NEARBY_VALUES = 3000
# Scopes clustered at once, so that their blocks fit on the driver.
SCOPES_AT_ONCE = 300


def feature_values(rfm: DataFrame) -> DataFrame:
    """(shop, feature, customer_id, value) rows, one per customer and feature."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast(VALUE_TYPE).alias("value")) for f in FEATURES
    ]))
    return rfm.select("shop", "customer_id", stacked.alias("fv")).select(
        "shop", F.col("fv.feature").alias("feature"), "customer_id", F.col("fv.value").alias("value")
    )


def _start_positions(n: int) -> list[int]:
    """0-based indexes of the 1/8, 3/8, 5/8 and 7/8 discrete percentiles of n sorted values."""
    return sorted({(n * j + 7) // 8 - 1 for j in START_EIGHTHS})


class _Group:
    """Values of one scope and feature, as sums of blocks in ascending order and the values of some blocks.

    Values are whole hundredths. A look into a block that isn't loaded adds it and those nearby to ``wanted``.
    """

    def __init__(self, blocks: np.ndarray):
        self.ids, self.low, self.high, values, weights, totals = blocks
        self.values, self.weights, self.totals = (np.append(0, np.cumsum(x)) for x in (values, weights, totals))
        self.loaded: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.wanted: set[int] = set()
        self.centres: list[float] | None = None
        self.seen: set[tuple[float, ...]] = set()

    def _inside(self, place: int) -> tuple[np.ndarray, np.ndarray] | None:
        block = int(self.ids[place])
        if block not in self.loaded:
            first, last = np.searchsorted(self.values, (self.values[place] - NEARBY_VALUES, self.values[place + 1] + NEARBY_VALUES))
            self.wanted.update(self.ids[first:last].tolist(), [block])
            self.wanted.difference_update(self.loaded)
        return self.loaded.get(block)

    def _start(self) -> list[float] | None:
        found = set()
        for position in _start_positions(int(self.values[-1])):
            place = int(np.searchsorted(self.values, position, "right")) - 1
            if inside := self._inside(place):
                found.add(float(inside[0][position - self.values[place]] / 100))
        return None if self.wanted else sorted(found)

    def _up_to(self, lower: float, upper: float) -> tuple[int, int]:
        """Members and total of all values at least as near to ``lower`` as to ``upper``."""
        def near(values: np.ndarray) -> np.ndarray:
            return np.abs(values / 100 - lower) <= np.abs(values / 100 - upper)

        place = int(np.count_nonzero(near(self.high)))
        members, total = int(self.weights[place]), int(self.totals[place])
        if place < len(self.ids) and near(self.low[place]) and (inside := self._inside(place)):
            own = near(inside[0])
            members, total = members + int(inside[1][own].sum()), total + int((inside[0] * inside[1])[own].sum())
        return members, total

    def settle(self) -> bool:
        """Move the centres until they stay; False if values of further blocks are needed first."""
        self.centres = self.centres or self._start()
        while self.centres:
            ends = [(0, 0), *(self._up_to(a, b) for a, b in zip(self.centres, self.centres[1:])), (int(self.weights[-1]), int(self.totals[-1]))]
            if self.wanted:
                return False
            moved = sorted(float(Fraction(t1 - t0, 100 * (n1 - n0))) if n1 > n0 else c
                           for c, (n0, t0), (n1, t1) in zip(self.centres, ends, ends[1:]))
            if moved == self.centres:
                return True
            if tuple(moved) in self.seen:
                raise RuntimeError("k-means centres repeat without settling")
            self.seen.add(tuple(moved))
            self.centres = moved
        return False


def _columns(df: DataFrame) -> dict[tuple[str, str], np.ndarray]:
    """The number columns of each (shop, feature), ordered by the first of them."""
    table = df.toArrow().to_pandas().sort_values(["shop", "feature", df.columns[2]])
    return {key: own.drop(columns=["shop", "feature"]).to_numpy(np.int64).T for key, own in table.groupby(["shop", "feature"])}


def kmeans_centres(weighted: DataFrame) -> dict[tuple[str, str], list[float]]:
    """Converged centres per (shop, feature) from different (shop, feature, value, weight) rows.

    Steps end when no centre moves; centres that come back to an earlier state without
    settling raise an error, so there is no limit on the number of steps. Each job loads,
    for all groups, the blocks in which their clusters end.
    """
    cents = (F.col("value") * 100).cast("long")
    placed = weighted.select("shop", "feature", cents.alias("cents"), "weight", F.floor(cents / BLOCK_VALUES).alias("block"))
    sums = placed.groupBy("shop", "feature", "block").agg(
        F.min("cents"), F.max("cents"), F.count("*"), F.sum("weight"), F.sum(F.col("cents") * F.col("weight")))
    groups = {key: _Group(blocks) for key, blocks in _columns(sums).items()}
    open_groups = groups
    while open_groups := {key: g for key, g in open_groups.items() if not g.settle()}:
        wanted = weighted.sparkSession.createDataFrame(
            [(*key, block) for key, g in open_groups.items() for block in g.wanted], "shop string, feature string, block long")
        inside = placed.join(F.broadcast(wanted), ["shop", "feature", "block"]).select("shop", "feature", "cents", "weight", "block")
        for key, (cents_, weights, blocks) in _columns(inside).items():
            group = open_groups[key]
            group.loaded.update({b: (cents_[blocks == b], weights[blocks == b]) for b in np.unique(blocks).tolist()})
            group.wanted.clear()
    return {key: g.centres for key, g in groups.items()}


def feature_centres(rfm: DataFrame) -> DataFrame:
    """Converged centres as ``recency_centres``, ``frequency_centres`` and ``revenue_centres`` per ``shop``."""
    weighted = stored(feature_values(rfm).groupBy("shop", "feature", "value").agg(F.count(F.lit(1)).alias("weight")), "feature-values")
    parts = max(1, -(-weighted.select("shop").distinct().count() // SCOPES_AT_ONCE))
    rows: dict[str, dict[str, list[float]]] = {}
    for part in range(parts):
        for (shop, feature), centres in kmeans_centres(weighted.where(F.pmod(F.xxhash64("shop"), F.lit(parts)) == part)).items():
            rows.setdefault(shop, {})[feature] = centres
    schema = ", ".join(["shop string", *(f"{f}_centres array<double>" for f in FEATURES)])
    return rfm.sparkSession.createDataFrame([(shop, *(own[f] for f in FEATURES)) for shop, own in rows.items()], schema)


def band_rank(feature: str, value: Column) -> Column:
    """Rank of the centre nearest to ``value`` (a tie goes to the lower one): 0 is worst, higher is better."""
    centres = F.col(f"{feature}_centres")
    apart = F.transform(centres, lambda c: F.abs(value.cast("double") - c))
    nearest = F.array_position(apart, F.array_min(apart)) - 1
    return (F.size(centres) - 1 - nearest if feature in DESCENDING_FEATURES else nearest).cast("int")


def with_ranks(rfm: DataFrame) -> DataFrame:
    """Stored ``rfm`` rows with ``r_rank``, ``f_rank`` and ``m_rank``."""
    ranks = [band_rank(feature, F.col(feature)).alias(f"{feature[0] if feature != 'revenue' else 'm'}_rank") for feature in FEATURES]
    return rfm.join(feature_centres(rfm), "shop").select(*rfm.columns, *ranks)


def cluster_feature(rfm: DataFrame) -> DataFrame:
    """Up to four ordered value bands per scope and feature, ranked so higher is better."""
    ranked = with_ranks(stored(rfm, "customer-features"))
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"), F.col(rank).alias("cluster_rank"))
                               for f, rank in zip(FEATURES, ("r_rank", "f_rank", "m_rank"))]))
    return ranked.select("shop", "customer_id", each.alias("e")).select("shop", "e.feature", "customer_id", "e.value", "e.cluster_rank")


def segment_label(score):
    expr = None
    for upper, label in SEGMENT_BANDS:
        expr = F.when(score <= upper, F.lit(label)) if expr is None else expr.when(score <= upper, F.lit(label))
    return expr


def rfm_segments_from(summary: DataFrame) -> DataFrame:
    """Cluster ranks, score and value segment per scope and customer."""
    ranked = with_ranks(stored(summary.select("shop", "customer_id", "recency", "frequency", "revenue"), "customer-features"))
    score = (F.col("r_rank") + F.col("f_rank") + F.col("m_rank")).cast("int")
    return ranked.select("*", score.alias("score"), segment_label(score).alias("segment"))


def rfm_segments(orders: DataFrame) -> DataFrame:
    """Value segments per scope and customer from the three cluster ranks."""
    return rfm_segments_from(customer_summary(orders))


def rfm_score_profile(segments: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency and revenue at each score."""
    return segments.groupBy("shop", "score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
    )


# Scatter plot pairs as (name, x feature, y feature).
SCATTER_PAIRS = (
    ("frequency_revenue", "frequency", "revenue"),
    ("recency_revenue", "recency", "revenue"),
    ("recency_frequency", "recency", "frequency"),
)


def segment_points(segments: DataFrame, revenue_cap: float = 50000, frequency_cap: int = 2000) -> DataFrame:
    """Points behind the segment scatter plots, outliers above the caps left out."""
    kept = segments.where((F.col("revenue") < F.lit(revenue_cap)) & (F.col("frequency") < F.lit(frequency_cap)))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("pair"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for name, x, y in SCATTER_PAIRS
    ]))
    return kept.select("shop", "customer_id", "segment", pairs.alias("p")).select(
        "shop", "p.pair", "customer_id", "segment", "p.x", "p.y"
    )


def customer_value_report(orders: DataFrame) -> DataFrame:
    """Value segments with the name and email of each customer's latest order."""
    profile = stored(customer_profile(orders), "customer-profile")
    contacts = profile.select(
        "shop", "customer_id",
        F.coalesce(F.col("name"), F.lit("-")).alias("name"),
        F.coalesce(F.col("email"), F.lit("No Email")).alias("email"),
    )
    return rfm_segments_from(profile).join(contacts, ["shop", "customer_id"]).select(
        "shop", "customer_id", "name", "email", "segment", "recency", "frequency", "revenue"
    )
