"""Interleaving sources so that every stretch of the corpus follows target weights.

The documents of a source are shuffled and cut into blocks of equal amounts of text,
to within one document. A block
of a source with weight w is one unit of work that is due every 1/w places: the
i-th block is released at place floor((i-1)/w) and must be placed before
ceil(i/w). Serving the earliest deadline among released blocks keeps every source
within one block of its target at every place (proportionate fairness). When
a source runs out, the others go on with their weights scaled up; every document
is used exactly once.

Weights with a common period, such as 1 to 300, are kept exactly: the period is
scheduled once and repeated. Other weights are kept to 12 digits until a source runs
out; if that takes longer than the longest period, they are rounded to whole shares
of it, which moves a source by less than one block per period.
"""

from __future__ import annotations

import heapq
import json
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storing import small_side, stored

#: Longest stretch that is scheduled place by place; tiny weights lengthen it (see ``longest_period``).
LONGEST_PERIOD = 1 << 17
FINE_PERIOD = 1 << 40


def longest_period(weights: dict) -> int:
    """Places in which even the smallest weight gets at least two blocks."""
    return max(LONGEST_PERIOD, math.ceil(2 * sum(weights.values()) / min(weights.values())))


def whole_shares(weights: dict, period: int = LONGEST_PERIOD) -> dict:
    """Weights as positive whole numbers: exactly, if they add up to at most ``period``, else rounded to that sum."""
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    scale = Fraction(math.lcm(*(x.denominator for x in exact.values())), math.gcd(*(x.numerator for x in exact.values())))
    scale /= math.gcd(*(int(x * scale) for x in exact.values())) or 1
    if sum(exact.values()) * scale <= period and all((x * scale).denominator == 1 for x in exact.values()):
        return {s: int(x * scale) for s, x in exact.items()}
    period, total = max(period, len(weights)), sum(exact.values())
    exact = {s: x / total * period for s, x in exact.items()}
    shares = {s: max(1, int(x)) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (shares[s] - exact[s], str(s)))
    while (gap := period - sum(shares.values())) > 0:
        for s in by_rest[:gap]:
            shares[s] += 1
    while (gap := sum(shares.values()) - period) > 0:
        for s in [s for s in reversed(by_rest) if shares[s] > 1][:gap]:
            shares[s] -= 1
    return shares


def period_places(shares: dict, blocks: dict | None = None, longest: int | None = None) -> dict:
    """Places of every source's blocks in one period, by earliest deadline among released blocks.

    Stops where a source has placed all of its ``blocks``, or after ``longest`` places.
    """
    period = sum(shares.values())
    names = sorted(shares, key=str)
    waiting = [(0, n) for n in range(len(names))]
    ready: list[tuple[int, int]] = []
    places: dict = {s: [] for s in names}
    for place in range(min(period, longest or period)):
        while waiting and waiting[0][0] <= place:
            n = heapq.heappop(waiting)[1]
            done = len(places[names[n]])
            heapq.heappush(ready, (-(-(done + 1) * period // shares[names[n]]), n))
        n = heapq.heappop(ready)[1]
        source = names[n]
        places[source].append(place)
        done = len(places[source])
        if blocks and done == blocks[source]:
            break
        if done < shares[source]:
            heapq.heappush(waiting, (done * period // shares[source], n))
    return places


def block_schedule(weights: dict, blocks: dict) -> list[dict]:
    """Runs of periods for each source until all ``blocks`` (source -> number) are placed.

    A run holds blocks ``first_block`` up to ``last_block`` (exclusive) of a source; block b of
    it lies at ``first_place + (b - first_block) // n * period + places[(b - first_block) % n]``,
    with n places.
    """
    left, runs, first_place = {s: n for s, n in blocks.items() if n > 0}, [], 0
    while left:
        own = {s: weights[s] for s in left}
        shares, longest, times = whole_shares(own, FINE_PERIOD), longest_period(own), 1
        places = period_places(shares, left, longest)
        if all(len(places[s]) < n for s, n in left.items()):  # no source ends yet: repeat whole periods
            if sum(shares.values()) > longest:
                places = period_places(whole_shares(own, longest), left)
            times = min(n // len(places[s]) for s, n in left.items() if places[s])
        length = sum(map(len, places.values()))
        for s in list(left):
            if n := len(places[s]) * times:
                first = blocks[s] - left[s]
                runs.append({"source": s, "first_block": first, "last_block": first + n, "first_place": first_place,
                             "period": length, "places": places[s]})
                left[s] -= n
                if not left[s]:
                    del left[s]
        first_place += length * times
    return runs


def _stored_rows(spark: SparkSession, rows: list[dict], fields: str, name: str) -> DataFrame:
    """Rows made on the driver as a stored table."""
    return stored(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>"))), name)


def block_cuts(lengths: DataFrame, block_chars: int) -> DataFrame:
    """Where the blocks of every source begin: ``_no``, ``_range`` and ``_cuts`` (``at``, ``block``).

    ``lengths`` has a row per document: ``_no`` of the source, its number of
    ``_blocks``, the document's place ``_at`` in the shuffled source, the
    ``_range`` of places that it is in, and ``chars``. Text is summed over groups
    of ranges, then ranges, then documents, so no source is summed in one task.
    """
    def before(*keys: str, order: str) -> Column:
        return F.coalesce(F.sum("chars").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    group = F.floor(F.col("_range") / F.ceil(F.sqrt("_blocks"))).alias("_group")
    ranges = stored(lengths.groupBy("_no", group, "_range").agg(F.sum("chars").alias("chars")), "range-lengths")
    groups = ranges.groupBy("_no", "_group").agg(F.sum("chars").alias("chars")).select("_no", "_group", before("_no", order="_group").alias("_first"))
    firsts = stored(ranges.withColumn("_inner", before("_no", "_group", order="_range")).join(groups, ["_no", "_group"])
                    .select("_no", "_range", (F.col("_first") + F.col("_inner")).alias("_first")), "range-starts")
    # Rows of equal place are repeats of one document and stay together.
    earlier = Window.partitionBy("_no", "_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    placed = lengths.withColumn("_inner", F.coalesce(F.sum("chars").over(earlier), F.lit(0))).join(small_side(firsts), ["_no", "_range"])
    block = F.floor((F.col("_first") + F.col("_inner")) / block_chars).alias("block")
    return (placed.groupBy("_no", "_range", block).agg(F.min("_at").alias("at"))
            .groupBy("_no", "_range").agg(F.collect_list(F.struct("at", "block")).alias("_cuts")))


def mix_sources(docs: DataFrame, weights: dict | None = None, block_chars: int = 1 << 16, evenness: float = 0.5) -> DataFrame:
    """``docs`` with ``block`` (in its source) and ``place`` (of that block in the mixture, from 0).

    ``weights`` gives each source its target share of the text; without it, a
    source's weight is its size to the power ``1 - evenness``, which lifts small
    sources. Sources missing in ``weights`` follow after all others. A null
    source is a source of its own; null texts count as empty; repeated rows stay
    together. A document longer than a block also takes up the places of the
    blocks after it. Existing columns ``block`` and ``place`` are replaced; all others
    are kept, whatever their names.
    """
    docs = docs.drop("block", "place")
    spark, at = docs.sparkSession, F.pmod(F.xxhash64("doc_id"), F.lit(1 << 48))
    lengths = stored(docs.select("source", at.alias("_at"), (F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars")), "text-lengths")
    # One row per source reaches the driver.
    sizes = {r["source"]: r["chars"] for r in lengths.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    blocks = {s: -(-n // block_chars) for s, n in sizes.items()}
    number = {source: no for no, source in enumerate(blocks)}
    numbers = small_side(_stored_rows(spark, [{"_source": s, "_no": no, "_blocks": blocks[s]} for s, no in number.items()],
                                      "_source: string, _no: int, _blocks: long", "source-numbers"), len(number))

    def in_ranges(rows: DataFrame) -> DataFrame:
        return rows.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
            "_range", F.floor(F.col("_at") / F.lit(float(1 << 48)) * F.col("_blocks")))

    cuts = stored(block_cuts(in_ranges(lengths), block_chars), "block-cuts")
    if weights is None:
        weights = {s: n ** (1 - evenness) for s, n in sizes.items()}
    wanted = {s: w for s, w in weights.items() if s in sizes and w > 0}
    runs = block_schedule(wanted, {s: blocks[s] for s in wanted})
    others = {s: blocks[s] for s in sizes if s not in wanted}
    after = sum(blocks[s] for s in wanted)
    runs += [r | {"first_place": r["first_place"] + after} for r in block_schedule(others, others)]

    plan = _stored_rows(spark, [{**r, "source": number[r["source"]], "run": n} for n, r in enumerate(runs)],
                        "source: int, run: int, first_block: long, last_block: long, first_place: long, period: long, places: array<int>",
                        "block-schedule").withColumnRenamed("source", "_no")
    turns = small_side(plan.select("run", F.posexplode("places").alias("turn", "inner_place")), sum(len(r["places"]) for r in runs))
    plan = small_side(plan.withColumn("turns", F.size("places")).drop("places"), len(runs))
    own = F.array_max(F.filter("_cuts", lambda cut: cut["at"] <= F.col("_at")))["block"]
    # The documents travel as one column, so that their own names can't clash with those used here.
    whole = docs.select("source", at.alias("_at"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    placed = in_ranges(whole).join(small_side(cuts), ["_no", "_range"]).withColumn("block", own).join(plan, "_no").where(
        (F.col("block") >= F.col("first_block")) & (F.col("block") < F.col("last_block")))
    round_no, turn = F.floor((F.col("block") - F.col("first_block")) / F.col("turns")), (F.col("block") - F.col("first_block")) % F.col("turns")
    place = F.col("first_place") + round_no * F.col("period") + F.col("inner_place")
    return placed.withColumn("turn", turn.cast("int")).join(turns, ["run", "turn"]).select("_doc.*", "block", place.alias("place"))


def mixed_order() -> list[Column]:
    """Sort keys for the result of ``mix_sources``, shuffling the documents within a block."""
    return [F.col("place"), F.xxhash64("doc_id"), F.col("doc_id")]


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """Sort the result of ``mix_sources`` over all its files."""
    return mixed.orderBy(*mixed_order())
