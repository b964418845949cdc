"""Payment statistics of any period from daily summaries.

Each segment and posting day keeps a count, the extremes and a mergeable quantile sketch of
its amounts.  Statistics of a month, a year or twelve rolling months merge these
summaries and never read the payments again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runoff.functions.keys import as_list

#: Size of a sketch.  Ranks are off by about 0.3% of the amounts at most.
SKETCH_SIZE = 1000
PROBABILITIES = {"q15": 0.15, "median": 0.5, "p75": 0.75, "q85": 0.85}


def utc_date(time: str | Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def daily_summaries(df: DataFrame, by: str | Sequence[str] = "statutory_class", posted: str = "recorded_at") -> DataFrame:
    """``by, day, payments, minimum, maximum, sketch`` of the amounts posted per segment and day; NULL amounts are left out."""
    amounts = df.where(F.col("gross_paid").isNotNull())
    return amounts.groupBy(*as_list(by), utc_date(posted).alias("day")).agg(
        F.count("gross_paid").alias("payments"),
        F.min("gross_paid").alias("minimum"),
        F.max("gross_paid").alias("maximum"),
        F.kll_sketch_agg_double(F.col("gross_paid").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """Summaries of larger groups, such as months, from those of days."""
    return summaries.groupBy(*keys).agg(
        F.sum("payments").alias("payments"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def rolling_statistics(summaries: DataFrame, by: str | Sequence[str] = "statutory_class", months: int = 12, k: float = 1.5) -> DataFrame:
    """Statistics and outlier fences of the last ``months`` months per segment and month.

    Returns ``by, month, payments, minimum, q15, median, p75, q85, maximum, lower, upper``
    for the months, up to the latest of any segment, whose period holds a payment.
    """
    by = as_list(by)
    monthly = merged(summaries, *by, F.trunc("day", "month").alias("month"))
    latest = summaries.agg(F.trunc(F.max("day"), "month")).scalar()
    periods = monthly.withColumn("month", F.explode(F.expr(f"sequence(month, add_months(month, {months - 1}), interval 1 month)")))
    stats = merged(periods.where(F.col("month") <= latest), *by, "month")
    quantiles = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(p)) for name, p in PROBABILITIES.items()}
    width = k * (F.col("q85") - F.col("q15"))
    return stats.withColumns(quantiles).select(
        *by, "month", "payments", "minimum", *PROBABILITIES, "maximum", (F.col("q15") - width).alias("lower"), (F.col("q85") + width).alias("upper")
    )
