"""Summaries of simulated reserves and risk margins.

Input is the table of samples from :func:`runoff.operators.bootstrap.bootstrap_reserves`
(``by, replicate, origin_idx, latest, ibnr``), or its packed form for many segments.
Quantiles interpolate linearly between order statistics (Hyndman and Fan type 7); each
group holds one value per replicate, so exact quantiles are cheap here.

Margins are one-sided and not floored at zero:

* *diversified*: 75th percentile of the total IBNR minus its mean;
* *summed* (undiversified): sum over origins of each origin's 75th percentile minus
  the mean total;
* *flat*: a fixed load on the mean IBNR (25% by default), not a percentile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runoff.functions.keys import as_list, join_keys
from runoff.functions.quantiles import list_quantile

DIVERSIFIED = "Risk Margin @ 75% CI"
SUMMED = "Risk Margin from Summing"
FLAT_ROWS = ("Mean IBNR", "Total IBNR (75%)", "Risk Margin")


def replicate_totals(samples: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Total latest and total IBNR per segment and replicate."""
    by = as_list(by)
    return samples.groupBy(*by, "replicate").agg(
        F.sum("latest").alias("latest"), F.sum("ibnr").alias("total_ibnr")
    )


def _is_packed(samples: DataFrame) -> bool:
    return "replicate" not in samples.columns


def total_lists(samples: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Total latest and the list ``totals`` of total IBNR, in one or several rows per segment.

    ``totals`` is NULL or empty where the bootstrap is undefined.
    """
    by = as_list(by)
    if not _is_packed(samples):
        return replicate_totals(samples, by).groupBy(*by).agg(F.max("latest").alias("latest"), F.collect_list("total_ibnr").alias("totals"))
    latest = F.aggregate("latest", F.lit(0.0), lambda total, x: total + x)
    return samples.select(*by, latest.alias("latest"), "totals")


def _pct_name(p: float) -> str:
    return f"ibnr_{round(p * 100):d}"


def reserve_summary(
    samples: DataFrame, by: str | Sequence[str] = "statutory_class", probs: Sequence[float] = (0.75, 0.95)
) -> DataFrame:
    """Latest, mean ultimate, mean IBNR, its sample SD and quantiles of the total IBNR."""
    by = as_list(by)
    values = total_lists(samples, by).groupBy(*by).agg(F.max("latest").alias("latest"), F.sort_array(F.flatten(F.collect_list("totals"))).alias("_t"))
    start = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))

    def add(acc: Column, x: Column) -> Column:
        """Running mean and sum of squared deviations from it."""
        mean = acc["mean"] + (x - acc["mean"]) / (acc["n"] + 1)
        return F.struct((acc["n"] + 1).alias("n"), mean.alias("mean"), (acc["squares"] + (x - acc["mean"]) * (x - mean)).alias("squares"))

    moments = F.when(F.size("_t") > 0, F.aggregate("_t", start, add)).alias("m")
    quantiles = [list_quantile("_t", p).alias(_pct_name(p)) for p in probs]
    return values.select(*by, "latest", moments, *quantiles).select(
        *by,
        "latest",
        (F.col("latest") + F.col("m.mean")).alias("mean_ultimate"),
        F.col("m.mean").alias("mean_ibnr"),
        F.sqrt(F.try_divide("m.squares", F.col("m.n") - 1)).alias("sd_ibnr"),
        *[_pct_name(p) for p in probs],
    )


def origin_quantiles(samples: DataFrame, by: str | Sequence[str] = "statutory_class", p: float = 0.75) -> DataFrame:
    """Quantile ``p`` of the simulated IBNR of every origin."""
    by = as_list(by)
    if not _is_packed(samples):
        return samples.groupBy(*by, "origin_idx").agg(F.percentile("ibnr", float(p)).alias(_pct_name(p)))
    ibnr = F.coalesce("ibnr", F.array().cast("array<array<double>>")).alias("ibnr")
    origins = samples.select(*by, "origin_idx", ibnr).select(*by, F.inline(F.arrays_zip("origin_idx", "ibnr")))
    values = origins.groupBy(*by, "origin_idx").agg(F.sort_array(F.flatten(F.collect_list("ibnr"))).alias("_t"))
    return values.select(*by, "origin_idx", list_quantile("_t", p).alias(_pct_name(p)))


def risk_margins(
    summary: DataFrame, quantiles: DataFrame, by: str | Sequence[str] = "statutory_class", p: float = 0.75
) -> DataFrame:
    """Both margins as ``(by, description, value)`` rows, diversified first."""
    by = as_list(by)
    q = _pct_name(p)
    summed = quantiles.groupBy(*by).agg(F.sum(q).alias("sum_q"))
    x = join_keys(summary.select(*by, "mean_ibnr", q), summed, by, "left")
    rows = F.array(
        F.struct(F.lit(DIVERSIFIED).alias("description"), (F.col(q) - F.col("mean_ibnr")).alias("value")),
        F.struct(F.lit(SUMMED).alias("description"), (F.col("sum_q") - F.col("mean_ibnr")).alias("value")),
    )
    return x.select(*by, F.inline(rows))


def risk_margin_diversified(summary: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Quantile of the total IBNR minus its mean, one row per segment."""
    by = as_list(by)
    return summary.select(*by, F.lit(DIVERSIFIED).alias("description"), (F.col("ibnr_75") - F.col("mean_ibnr")).alias("value"))


def risk_margin_summed(summary: DataFrame, quantiles: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Sum of per-origin quantiles minus the mean total IBNR, one row per segment."""
    by = as_list(by)
    return risk_margins(summary, quantiles, by).where(F.col("description") == SUMMED)


def flat_risk_margin(summary: DataFrame, by: str | Sequence[str] = "statutory_class", load: float = 0.25) -> DataFrame:
    """Mean IBNR, mean plus the load, and the load itself, rounded half-even to cents."""
    by = as_list(by)
    m = F.col("mean_ibnr")
    rows = F.array(
        F.struct(F.lit(FLAT_ROWS[0]).alias("metric"), F.bround(m, 2).alias("value")),
        F.struct(F.lit(FLAT_ROWS[1]).alias("metric"), F.bround(m * (1 + load), 2).alias("value")),
        F.struct(F.lit(FLAT_ROWS[2]).alias("metric"), F.bround(m * load, 2).alias("value")),
    )
    return summary.select(*by, F.inline(rows))
