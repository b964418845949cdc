"""Exact quantiles of groups of any size, without holding a group in memory.

:func:`exact_percentiles` interpolates linearly between order statistics (position
``1 + p(n - 1)``) and finds those in two passes over the rows:

1. per group, the count and ``percentile_approx`` a little below and above each quantile.
   The sketch's rank error is at most ``n / accuracy``, so the two values bracket the wanted
   order statistics;
2. per group and quantile, how many values lie below and above the bracket and how often
   each value inside it occurs.  Running totals over the distinct values then give the order statistics.

Both passes aggregate before the shuffle, so neither a hot group nor a very frequent value
gathers rows in one task.  Should a bracket ever miss its order statistic, the job stops
with an error rather than return a wrong figure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.keys import as_list, join_keys, small_side

ACCURACY = 100_000


def list_quantile(values: str, p: float) -> Column:
    """Exact type-7 quantile of a sorted list column; NULL for an empty one."""
    position = F.lit(float(p)) * (F.size(values) - 1)
    below = F.floor(position).cast("int")
    low = F.get(values, below)
    return low + (position - below) * (F.coalesce(F.get(values, below + 1), low) - low)


def exact_percentiles(
    df: DataFrame,
    by: str | Sequence[str],
    value: str | Column,
    probs: Mapping[str, float],
    accuracy: int = ACCURACY,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Exact type-7 quantiles of ``value`` per group, as ``by, n, <extra>..., <name>...`` rows.

    NULL values are ignored; groups without values do not appear.  ``extra`` holds further
    aggregates over the rows with a value, computed in the first pass.
    """
    by, extra, delta = as_list(by), dict(extra or {}), 5.0 / accuracy
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    edges = [e for p in probs.values() for e in (max(0.0, p - delta), min(1.0, p + delta))]
    stats = small_side(
        df.where(v.isNotNull()).groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(v, F.array(*map(F.lit, edges)), accuracy).alias("_edges"),
            *[agg.alias(name) for name, agg in extra.items()],
        )
    )
    return order_statistics(df.select(*by, v.alias("_v")).where("_v is not null"), stats, by, probs).select(*by, "n", *extra, *probs)


def order_statistics(values: DataFrame, stats: DataFrame, by: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """``stats`` with one column per quantile of ``_v``, found between its ``_edges`` (two per quantile)."""
    brackets = F.array(*[
        F.struct(F.lit(i).alias("i"), F.col("_edges")[2 * i].alias("low"), F.col("_edges")[2 * i + 1].alias("high")) for i in range(len(probs))
    ])
    near = join_keys(values, stats.select(*by, brackets.alias("_brackets")), by).select(*by, "_v", F.explode("_brackets").alias("b"))
    # Zones: all values below the bracket, each value inside it, all values above it.
    zone = F.when(F.col("_v") < F.col("b.low"), 0).when(F.col("_v") <= F.col("b.high"), 1).otherwise(2)
    value = F.when(F.col("zone") == 1, F.col("_v"))
    counts = near.select(*by, F.col("b.i").alias("i"), "_v", zone.alias("zone")).groupBy(*by, "i", "zone", value.alias("v")).agg(
        F.count(F.lit(1)).alias("_times"), F.min("_v").alias("_min"), F.max("_v").alias("_max")
    )
    running = Window.partitionBy(*by, "i").orderBy("zone", "v").rowsBetween(Window.unboundedPreceding, 0)
    totals = join_keys(counts.withColumn("_last", F.sum("_times").over(running)), stats.select(*by, "n"), by)
    p = F.element_at(F.array(*[F.lit(float(x)) for x in probs.values()]), F.col("i") + 1)
    position = F.lit(1.0) + p * (F.col("n") - 1)
    k = F.floor(position)

    def at(rank: Column) -> Column:
        """The value of that rank: inside the bracket, or the nearest one on either side of it."""
        first = F.col("_last") - F.col("_times") + 1
        within = (F.col("zone") == 1) & rank.between(first, F.col("_last"))
        below, above = (F.col("zone") == 0) & (rank == F.col("_last")), (F.col("zone") == 2) & (rank == first)
        return F.max(F.when(within, F.col("v")).when(below, F.col("_max")).when(above, F.col("_min")))

    found = totals.groupBy(*by, "i").agg(
        F.max(position - k).alias("_part"), at(k).alias("_lower"), at(F.least(k + 1, F.col("n"))).alias("_upper")
    )
    whole = F.col("_lower").isNotNull() & F.col("_upper").isNotNull()
    quantile = F.when(whole, F.col("_lower") + F.col("_part") * (F.col("_upper") - F.col("_lower"))).otherwise(
        F.raise_error(F.lit("a quantile's bracket missed its order statistic"))
    )
    each = found.groupBy(*by).agg(*[F.max(F.when(F.col("i") == i, quantile)).alias(name) for i, name in enumerate(probs)])
    return join_keys(stats, each, by)
