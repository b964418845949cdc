"""The four panels of the bootstrap plot, as tables.

1. :func:`reserve_histogram` -- distribution of the total simulated IBNR;
2. :func:`reserve_ecdf` -- its empirical distribution function;
3. :func:`ultimate_spread` -- five-number summary and mean of each origin's ultimate;
4. :func:`latest_backtest` -- each origin's latest actual increment against the spread
   of its resampled values.

:func:`next_period_backtest` holds the simulated range against payments it has not seen.

Every group here holds one value per replicate, so windows and exact percentiles over
a segment stay bounded whatever the size of the payments table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.keys import as_list, join_keys
from runoff.operators.margins import replicate_totals, total_lists
from runoff.operators.triangles import MONEY

FIVE = (0.0, 0.25, 0.5, 0.75, 1.0)


def reserve_histogram(samples: DataFrame, by: str | Sequence[str] = "statutory_class", bins: int | None = None) -> DataFrame:
    """Counts of replicate totals in equal-width bins between their minimum and maximum.

    ``bins`` defaults to Sturges' rule, ``ceil(log2(n) + 1)`` for ``n`` replicates.
    The maximum falls in the last bin.  Every bin appears, empty ones with 0.
    Returns ``by, bin, lower, upper, replicates, share``.
    """
    by = as_list(by)
    totals = replicate_totals(samples, by).where(F.col("total_ibnr").isNotNull())
    n_bins = F.lit(bins) if bins else F.ceil(F.log2(F.col("n")) + 1).cast("int")
    ranges = totals.groupBy(*by).agg(
        F.min("total_ibnr").alias("lo"), F.max("total_ibnr").alias("hi"), F.count(F.lit(1)).alias("n")
    ).withColumn("bins", n_bins)
    x = join_keys(totals.select(*by, "total_ibnr"), ranges.select(*by, "lo", "hi", "bins"), by)
    bucket = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.width_bucket(F.col("total_ibnr"), F.col("lo"), F.col("hi"), F.col("bins")), F.col("bins"))
    )
    counts = x.groupBy(*by, bucket.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("replicates"))
    grid = ranges.select(*by, "lo", "hi", "bins", "n", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    out = join_keys(grid, counts, [*by, "bin"], "left")
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    return out.select(
        *by,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("replicates"), F.lit(0)).alias("replicates"),
        (F.coalesce(F.col("replicates"), F.lit(0)) / F.col("n")).alias("share"),
    )


def reserve_ecdf(samples: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Empirical distribution function of the total IBNR at each replicate's total."""
    by = as_list(by)
    totals = replicate_totals(samples, by).where(F.col("total_ibnr").isNotNull())
    w = Window.partitionBy(*by).orderBy("total_ibnr")
    return totals.select(*by, "replicate", "total_ibnr", F.cume_dist().over(w).alias("ecdf"))


def ultimate_spread(samples: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Minimum, quartiles, maximum and mean of the simulated ultimate of every origin."""
    by = as_list(by)
    ult = F.col("latest") + F.col("ibnr")
    stats = samples.groupBy(*by, "origin_idx").agg(
        F.max("latest").alias("latest"),
        F.percentile(ult, F.array(*[F.lit(p) for p in FIVE])).alias("_q"),
        F.avg(ult).alias("mean_ultimate"),
    )
    names = ("min_ultimate", "q25", "median", "q75", "max_ultimate")
    return stats.select(*by, "origin_idx", "latest", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "mean_ultimate")


def latest_backtest(pseudo: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Latest actual increment of each origin against its resampled values.

    ``pseudo`` is the output of :func:`runoff.operators.bootstrap.resample_triangles`.
    Returns ``by, origin_idx, dev, actual, min_resampled, q25, median, q75,
    max_resampled, mean_resampled, actual_rank`` where ``actual_rank`` is the share of
    resampled values at or below the actual increment.
    """
    by = as_list(by)
    diag = F.col("dev") == F.col("valuation_idx") - F.col("origin_idx")
    sims = pseudo.where(diag).groupBy(*by, "origin_idx", "dev").agg(
        F.percentile("pseudo_incremental", F.array(*[F.lit(p) for p in FIVE])).alias("_q"),
        F.avg("pseudo_incremental").alias("mean_resampled"),
        F.max("incremental").alias("actual"),
        F.avg((F.col("pseudo_incremental") <= F.col("incremental")).cast("double")).alias("actual_rank"),
    )
    names = ("min_resampled", "q25", "median", "q75", "max_resampled")
    return sims.select(
        *by, "origin_idx", "dev", "actual", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "mean_resampled", "actual_rank"
    )


def next_period_backtest(
    tri: DataFrame, older: dict[str, DataFrame], samples: DataFrame, by: str | Sequence[str] = "statutory_class"
) -> DataFrame:
    """Payments of each segment's valuation period within the range simulated a period earlier.

    ``older`` is the model fitted to :func:`runoff.operators.triangles.period_earlier` of ``tri``
    and ``samples`` its simulated payments of the next period.  Only origins with a projection
    count: neither the oldest one, which has no factor left, nor the one that began since.

    Returns one row per segment: ``by, valuation_idx, actual, expected, level``.  ``level`` is the
    share of simulated totals below the actual one, those within 0.01 of it counting half.  It is
    NULL where no origin counts or the bootstrap is undefined; without origins both amounts are 0.
    """
    by = as_list(by)
    cells = tri.withColumn("_oldest", F.min("origin_idx").over(Window.partitionBy(*by)))
    tested = (F.col("origin_idx") + F.col("dev") == F.col("valuation_idx")) & (F.col("origin_idx") > F.col("_oldest")) & (F.col("dev") > 0)
    actual = cells.groupBy(*by).agg(
        F.max("valuation_idx").alias("valuation_idx"),
        F.coalesce(F.sum(F.when(tested, F.col("incremental"))), F.lit(0)).cast(MONEY).alias("actual"),
        F.count_if(tested).alias("origins"),
    )
    factors = older["factors"].select(*by, F.col("dev").alias("last_dev"), "factor")
    expected = join_keys(older["ladder"], factors, [*by, "last_dev"]).groupBy(*by).agg(
        F.sum(F.col("latest") * (F.col("factor") - 1)).alias("expected")
    )
    totals = join_keys(total_lists(samples, by).select(*by, "totals"), actual.select(*by, "actual"), by).select(*by, "actual", F.explode("totals").alias("total_ibnr"))
    gap = F.col("total_ibnr") - F.col("actual").cast("double")
    levels = totals.groupBy(*by).agg(F.avg(F.when(F.abs(gap) <= 0.01, 0.5).otherwise((gap < 0).cast("double"))).alias("level"))
    x = join_keys(join_keys(actual, expected, by, "left"), levels, by, "left")
    return x.select(
        *by,
        "valuation_idx",
        "actual",
        F.coalesce("expected", F.lit(0.0)).alias("expected"),
        F.when(F.col("origins") > 0, F.col("level")).alias("level"),
    )


def range_coverage(backtest: DataFrame, levels: Sequence[float] = (0.5, 0.75, 0.95)) -> DataFrame:
    """Share of segments whose actual payments fell at or below each level of their simulated range.

    Ranges that hold give shares close to the levels.  Segments without a level are left out.
    Returns ``level, share, segments``.
    """
    shares = [F.struct(F.lit(p).alias("level"), F.avg((F.col("level") <= p).cast("double")).alias("share"), F.count("level").alias("segments")) for p in levels]
    return backtest.agg(F.array(*shares).alias("shares")).select(F.inline("shares"))
