"""Deterministic chain ladder on a calendar-grid triangle.

Per segment, with ``C[i,j]`` the cumulative amount of origin ``i`` at development
``j``, ``V`` the valuation period and ``d(i) = V - i`` the last past development of
origin ``i``:

* ``f[j] = sum C[i,j+1] / sum C[i,j]`` over origins with ``d(i) > j``; 1 when the
  denominator is 0 or empty, so the last factor is 1 (no tail);
* ``cdf[j]`` is the product of ``f[k]`` for ``k >= j``;
* ``latest[i] = C[i,d(i)]``, ``ultimate = latest * cdf[d(i)]``, ``ibnr = ultimate - latest``;
* fitted cumulative ``U[i] / cdf[j]``, fitted increment its difference along ``j``,
  Pearson residual ``(X - m) / sqrt(|m|)`` (NULL when ``m`` is 0 or NULL);
* ``dof = n_obs - (origins + devs - 1)``, ``phi = sum r^2 / dof``,
  ``adjust = sqrt(n_obs / dof)``; both NULL when ``dof <= 0``.

Money is summed as decimals, so sums do not depend on partitioning; ratios are taken
in double precision.  All tables here have one row per cell, origin or segment, so
their size follows the calendar span and the number of segments, never the number
of payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runoff.functions.keys import as_list, join_keys


def development_factors(
    tri: DataFrame, by: str | Sequence[str] = "statutory_class", pool: str | Sequence[str] | None = None
) -> DataFrame:
    """Volume-weighted age-to-age factors and factors to ultimate.

    ``tri`` is a calendar triangle (see :mod:`runoff.operators.triangles`).  With ``pool``, columns
    of ``tri`` that group its segments, all triangles of a group share their factors,
    even if they are valued at different periods.
    Returns ``by`` (or ``pool``), ``dev, factor, cdf`` with one row per development period of the grid.
    """
    by = as_list(by)
    group = as_list(pool or by)
    w = Window.partitionBy(*by, "origin_idx").orderBy("dev")
    inner = F.col("dev") < F.col("valuation_idx") - F.col("origin_idx")
    cells = tri.select(
        *group,
        "dev",
        inner.alias("inner"),
        "cumulative",
        F.lead("cumulative").over(w).alias("next_cumulative"),
    )
    sums = cells.groupBy(*group, "dev").agg(
        F.sum(F.when(F.col("inner"), F.col("next_cumulative"))).alias("num"),
        F.sum(F.when(F.col("inner"), F.col("cumulative"))).alias("den"),
    )
    factor = F.when(F.col("den").isNull() | (F.col("den") == 0), F.lit(1.0)).otherwise(
        F.col("num").cast("double") / F.col("den").cast("double")
    )
    to_ultimate = Window.partitionBy(*group).orderBy(F.col("dev").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return sums.select(*group, "dev", factor.alias("factor")).withColumn("cdf", F.product("factor").over(to_ultimate))


def chain_ladder(tri: DataFrame, factors: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Latest paid, factor to ultimate, ultimate and IBNR per segment and origin.

    Returns ``by, origin_idx, latest, cdf, ultimate, ibnr, last_dev, valuation_idx``.
    """
    by = as_list(by)
    latest = tri.where(F.col("dev") == F.col("valuation_idx") - F.col("origin_idx")).select(
        *by, "origin_idx", F.col("dev").alias("last_dev"), F.col("cumulative").cast("double").alias("latest"), "valuation_idx"
    )
    cdf = factors.select(*by, F.col("dev").alias("last_dev"), "cdf")
    out = join_keys(latest, cdf, [*by, "last_dev"], "left")
    return out.select(
        *by,
        "origin_idx",
        "latest",
        "cdf",
        (F.col("latest") * F.col("cdf")).alias("ultimate"),
        (F.col("latest") * F.col("cdf") - F.col("latest")).alias("ibnr"),
        "last_dev",
        "valuation_idx",
    )


def pearson_residuals(
    tri: DataFrame, factors: DataFrame, ladder: DataFrame, by: str | Sequence[str] = "statutory_class"
) -> DataFrame:
    """Fitted increments and unscaled Pearson residuals on every past cell.

    Returns ``by, origin_idx, dev, incremental, fitted, residual, valuation_idx``;
    gaps count as an increment of 0.
    """
    by = as_list(by)
    past = tri.where(F.col("is_past")).select(
        *by,
        "origin_idx",
        "dev",
        F.coalesce(F.col("incremental"), F.lit(0)).cast("double").alias("incremental"),
        "valuation_idx",
    )
    x = join_keys(past, ladder.select(*by, "origin_idx", "ultimate"), [*by, "origin_idx"], "left")
    x = join_keys(x, factors.select(*by, "dev", "cdf"), [*by, "dev"], "left")
    w = Window.partitionBy(*by, "origin_idx").orderBy("dev")
    fitted_cum = F.when(F.col("cdf") != 0, F.col("ultimate") / F.col("cdf"))
    x = x.withColumn("fitted_cum", fitted_cum)
    fitted = F.col("fitted_cum") - F.lag("fitted_cum", 1, 0.0).over(w)
    x = x.withColumn("fitted", fitted)
    residual = F.when(
        F.col("fitted") != 0, (F.col("incremental") - F.col("fitted")) / F.sqrt(F.abs(F.col("fitted")))
    )
    return x.select(*by, "origin_idx", "dev", "incremental", "fitted", residual.alias("residual"), "valuation_idx")


def dispersion(residuals: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Scale parameter of the over-dispersed Poisson chain ladder per segment.

    ``n_obs`` counts past cells, gaps and NULL residuals included.  The grid's
    origins and development periods are all present among past cells (the oldest
    origin reaches the last development period), so they are counted from the
    residuals themselves.  Returns ``by, n_obs, dof, phi, adjust``.
    """
    by = as_list(by)
    stats = residuals.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n_obs"),
        (F.max("origin_idx") - F.min("origin_idx") + 1).alias("n_origins"),
        (F.max("dev") + 1).alias("n_devs"),
        F.coalesce(F.sum(F.col("residual") * F.col("residual")), F.lit(0.0)).alias("sum_sq"),
    )
    dof = (F.col("n_obs") - (F.col("n_origins") + F.col("n_devs") - 1)).cast("int")
    stats = stats.withColumn("dof", dof)
    positive = F.col("dof") > 0
    return stats.select(
        *by,
        "n_obs",
        "dof",
        F.when(positive, F.col("sum_sq") / F.col("dof")).alias("phi"),
        F.when(positive, F.sqrt(F.col("n_obs") / F.col("dof"))).alias("adjust"),
    )


def fit(tri: DataFrame, by: str | Sequence[str] = "statutory_class") -> dict[str, DataFrame]:
    """Factors, chain ladder, residuals and dispersion of one triangle."""
    by = as_list(by)
    factors = development_factors(tri, by)
    ladder = chain_ladder(tri, factors, by)
    residuals = pearson_residuals(tri, factors, ladder, by)
    return {"factors": factors, "ladder": ladder, "residuals": residuals, "dispersion": dispersion(residuals, by)}


def ladder_totals(ladder: DataFrame, by: str | Sequence[str] = "statutory_class") -> DataFrame:
    """Sums of latest, ultimate and IBNR over the origins of each segment."""
    by = as_list(by)
    return ladder.groupBy(*by).agg(
        F.sum("latest").alias("latest"), F.sum("ultimate").alias("ultimate"), F.sum("ibnr").alias("ibnr")
    )


def expected_payments(
    tri: DataFrame, factors: DataFrame, ladder: DataFrame, by: str | Sequence[str] = "statutory_class"
) -> DataFrame:
    """The future half of the triangle: what the chain ladder expects to be paid in each cell.

    Returns ``by, origin_idx, dev, cumulative, incremental``; an origin's increments add
    up to its IBNR.
    """
    by = as_list(by)
    step = factors.select(*by, (F.col("dev") + 1).alias("dev"), "factor")
    future = join_keys(tri.where(~F.col("is_past")).select(*by, "origin_idx", "dev"), step, [*by, "dev"])
    future = join_keys(future, ladder.select(*by, "origin_idx", "latest"), [*by, "origin_idx"])
    along = Window.partitionBy(*by, "origin_idx").orderBy("dev")
    grown = future.withColumn("cumulative", F.col("latest") * F.product("factor").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.coalesce(F.lag("cumulative").over(along), F.col("latest"))
    return grown.select(*by, "origin_idx", "dev", "cumulative", (before * (F.col("factor") - 1)).alias("incremental"))


def prediction_errors(
    tri: DataFrame, factors: DataFrame, ladder: DataFrame, by: str | Sequence[str] = "statutory_class"
) -> DataFrame:
    """Standard errors of the reserves by Mack's formula (1993), without simulation.

    With ``S[j]`` the sum of the ``C[i,j]`` that have a successor, ``v[j]`` their variance
    around the factor and ``q[j] = v[j] / f[j]^2``, the squared error of an origin valued at
    ``d`` is ``U^2 sum q[j] (1 / P[j] + 1 / S[j])`` over ``j >= d``.  As the projected amount
    ``P[j]`` is ``U / cdf[j]``, two running sums over development periods serve all origins.
    The total adds the covariance of origins, which share their factors.  A variance with
    only one observation is taken from the two before it.

    Returns ``by, origin_idx, ibnr, standard_error, total_error``.  Errors are NULL for
    segments with one origin, with fewer than four development periods or with a cumulative
    amount that is not positive.
    """
    by = as_list(by)
    w = Window.partitionBy(*by, "origin_idx").orderBy("dev")
    past = tri.where("is_past").select(*by, "origin_idx", "dev", F.col("cumulative").cast("double").alias("c"), F.lead("cumulative").over(w).cast("double").alias("following"))
    fitted = join_keys(past.where(F.col("following").isNotNull()), factors, [*by, "dev"])
    gap = F.col("following") - F.col("factor") * F.col("c")
    sums = fitted.groupBy(*by, "dev").agg(
        F.sum("c").alias("s"),
        F.first("factor").alias("factor"),
        F.first("cdf").alias("cdf"),
        F.sum(F.when(F.col("c") > 0, gap * gap / F.col("c"))).alias("squares"),
        F.count("c").alias("n"),
    )
    in_order = Window.partitionBy(*by).orderBy("dev")
    own = F.when(F.col("n") > 1, F.col("squares") / (F.col("n") - 1))
    v1, v2 = F.lag("own").over(in_order), F.lag("own", 2).over(in_order)
    borrowed = F.when(v2 == 0, 0.0).otherwise(F.least(v1, v2, v1 * v1 / v2))
    q = F.try_divide(F.coalesce("own", "borrowed"), F.col("factor") * F.col("factor"))
    onward = Window.partitionBy(*by).orderBy(F.desc("dev")).rowsBetween(Window.unboundedPreceding, 0)
    errors = sums.withColumn("own", own).withColumn("borrowed", borrowed).withColumn("q", q)
    running = errors.select(
        *by,
        F.col("dev").alias("last_dev"),
        F.sum(F.col("q") * F.col("cdf")).over(onward).alias("process"),
        F.sum(F.try_divide("q", "s")).over(onward).alias("estimation"),
    )
    defined = past.groupBy(*by).agg(((F.countDistinct("origin_idx") > 1) & (F.max("dev") >= 3) & (F.min("c") > 0)).alias("defined"))
    x = join_keys(join_keys(ladder, running, [*by, "last_dev"], "left"), defined, by)
    later = Window.partitionBy(*by).orderBy(F.desc("origin_idx")).rowsBetween(Window.unboundedPreceding, -1)
    u, process, estimation = F.col("ultimate"), F.coalesce("process", F.lit(0.0)), F.coalesce("estimation", F.lit(0.0))
    x = x.withColumns({"square": u * process + u * u * estimation, "shared": 2 * u * estimation * F.coalesce(F.sum("ultimate").over(later), F.lit(0.0))})
    total = F.sum(F.col("square") + F.col("shared")).over(Window.partitionBy(*by))
    return x.select(
        *by,
        "origin_idx",
        "ibnr",
        F.when(F.col("defined"), F.sqrt(F.greatest("square", F.lit(0.0)))).alias("standard_error"),
        F.when(F.col("defined"), F.sqrt(total)).alias("total_error"),
    )


def tail_factors(
    factors: DataFrame,
    by: str | Sequence[str] = "statutory_class",
    periods: int = 100,
    least_factor: float = 1.0001,
    slowest_decay: float = -0.01,
    largest_tail: float = 2.0,
) -> DataFrame:
    """Factor for payments after the last development period, from an exponential decay.

    ``ln(factor - 1)`` is fitted by a straight line through the development periods whose
    factor is above ``least_factor``, and the line is continued for ``periods`` more.  The
    tail is 1 if fewer than three periods qualify, if the line falls more slowly than
    ``slowest_decay`` or if the tail would exceed ``largest_tail``.
    Returns ``by, fitted_devs, tail_factor``.
    """
    by = as_list(by)
    last = Window.partitionBy(*by)
    x = factors.withColumn("last_dev", F.max("dev").over(last))
    excess = F.when((F.col("factor") > least_factor) & (F.col("dev") < F.col("last_dev")), F.log(F.col("factor") - 1))
    x = x.withColumn("excess", excess).groupBy(*by).agg(
        F.count("excess").cast("int").alias("fitted_devs"),
        F.max("last_dev").alias("last_dev"),
        F.regr_slope("excess", F.col("dev").cast("double")).alias("slope"),
        F.regr_intercept("excess", F.col("dev").cast("double")).alias("intercept"),
    )
    later = F.sequence("last_dev", F.col("last_dev") + periods - 1)
    tail = F.aggregate(later, F.lit(1.0), lambda product, dev: product * (1 + F.exp(F.col("intercept") + F.col("slope") * dev)))
    x = x.withColumn("tail", tail)
    usable = (F.col("fitted_devs") >= 3) & (F.col("slope") <= slowest_decay) & (F.col("tail") <= largest_tail)
    return x.select(*by, "fitted_devs", F.when(usable, F.col("tail")).otherwise(1.0).alias("tail_factor"))
