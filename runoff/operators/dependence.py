"""Adding up simulated reserves of segments that depend on each other.

Segments are simulated independently.  For a given correlation their replicates are put in
the order of a normal copula before they are added up: a common and an own normal variate
rank the replicates of each segment, and the k-th smallest total takes the k-th place.
Every segment keeps its own distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.keys import as_list, join_keys
from runoff.session import materialize


def keyed_normal(*key: Column) -> Column:
    """A standard normal variate that depends on ``key`` only."""
    uniform = [(F.shiftrightunsigned(F.xxhash64(*key, F.lit(draw)), 11) + 0.5) / float(1 << 53) for draw in (1, 2)]
    return F.sqrt(-2 * F.log(uniform[0])) * F.cos(uniform[1] * 6.283185307179586)


def correlated_totals(
    totals: DataFrame, correlations: Sequence[float], by: str | Sequence[str] = "statutory_class", seed: int = 0
) -> DataFrame:
    """Sums over segments per replicate: ``correlation, replicate, total_ibnr``.

    ``totals`` has ``by, replicate, total_ibnr`` with the same replicates in every segment.
    """
    by = as_list(by)
    strengths = F.array(*[F.lit(float(c)) for c in correlations])
    places = totals.select(*by, "replicate", F.explode(strengths).alias("correlation"))
    common = keyed_normal(F.lit(seed), F.col("replicate"))
    own = keyed_normal(F.lit(seed), *[F.col(c) for c in by], F.col("replicate"), F.lit("own"))
    mixed = F.sqrt("correlation") * common + F.sqrt(1 - F.col("correlation")) * own
    places = places.withColumn("place", F.row_number().over(Window.partitionBy(*by, "correlation").orderBy(mixed, "replicate")))
    smallest_first = totals.select(*by, "total_ibnr", F.row_number().over(Window.partitionBy(*by).orderBy("total_ibnr", "replicate")).alias("place"))
    return join_keys(places, smallest_first, [*by, "place"]).groupBy("correlation", "replicate").agg(F.sum("total_ibnr").alias("total_ibnr"))


def portfolio_margins(
    totals: DataFrame, correlations: Sequence[float], by: str | Sequence[str] = "statutory_class", p: float = 0.75, seed: int = 0
) -> DataFrame:
    """Risk margin of all segments together for each correlation between them.

    Returns ``correlation, mean_ibnr, ibnr_75, risk_margin, summed_margin`` (for the default
    ``p``); the last is the sum of the segments' own margins.  Segments with a NULL total are
    left out; without any other, all figures are NULL.
    """
    by = as_list(by)
    totals = materialize(totals.where(F.col("total_ibnr").isNotNull()).select(*by, "replicate", "total_ibnr"))
    quantile = f"ibnr_{round(p * 100):d}"
    sums = correlated_totals(totals, correlations, by, seed).groupBy("correlation").agg(F.percentile("total_ibnr", p).alias(quantile))
    own = totals.groupBy(*by).agg(F.avg("total_ibnr").alias("mean"), F.percentile("total_ibnr", p).alias("q"))
    # The mean does not depend on the order, so all correlations share one figure.
    whole = own.agg(F.sum("mean").alias("mean_ibnr"), F.sum(F.col("q") - F.col("mean")).alias("summed_margin"))
    rows = totals.sparkSession.createDataFrame([(float(c),) for c in correlations], "correlation double")
    x = rows.join(F.broadcast(whole)).join(sums, "correlation", "left")
    return x.select("correlation", "mean_ibnr", quantile, (F.col(quantile) - F.col("mean_ibnr")).alias("risk_margin"), "summed_margin")
