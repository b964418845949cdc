"""Jobs over the ``claim_payments`` table: periods, triangles, chain ladder, insights.

Every job reads the whole table and handles all classes in one plan; the class is
taken exactly as stored and a NULL class is a class of its own.  The SQL constants
beside some jobs state the same result in plain SQL over a view named
``claim_payments``; the tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.functions.keys import join_keys
from runoff.operators import chain_ladder as cl
from runoff.operators import cohorts, insights, triangles, valuation
from runoff.plans.model import fit_and_keep
from runoff.session import materialize, work_dir
from runoff.sources.sinks import write_triangle, write_valuation
from runoff.sources.tables import CLAIM_PAYMENTS, read_table

BY = ["statutory_class"]


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim payments table."""
    return read_table(spark, tables_dir, CLAIM_PAYMENTS)


# ---------------------------------------------------------------- periods


def periods_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment tagged with its loss-year origin and development year."""
    return triangles.with_periods(payments(spark, tables_dir), "year")


def periods_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment tagged with its loss quarter and whole three-month steps of lag."""
    return triangles.with_periods(payments(spark, tables_dir), "quarter")


def periods_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment tagged with its loss month and calendar-month lag."""
    return triangles.with_periods(payments(spark, tables_dir), "month")


PERIODS_YEARLY_SQL = """
SELECT *, CAST(year(loss_date) AS INTEGER) AS origin_idx,
       lpad(CAST(year(loss_date) AS VARCHAR), 4, '0') AS origin,
       CAST(year(paid_date) - year(loss_date) AS INTEGER) AS dev
FROM claim_payments
"""

PERIODS_QUARTERLY_SQL = """
SELECT *, CAST(4 * year(loss_date) + quarter(loss_date) - 1 AS INTEGER) AS origin_idx,
       lpad(CAST(year(loss_date) AS VARCHAR), 4, '0') || '-Q' || CAST(quarter(loss_date) AS VARCHAR) AS origin,
       CAST(floor(((12 * year(paid_date) + month(paid_date)) - (12 * year(loss_date) + month(loss_date))) / 3.0) AS INTEGER) AS dev
FROM claim_payments
"""

PERIODS_MONTHLY_SQL = """
SELECT *, CAST(12 * year(loss_date) + month(loss_date) - 1 AS INTEGER) AS origin_idx,
       strftime(loss_date, '%Y-%m') AS origin,
       CAST((12 * year(paid_date) + month(paid_date)) - (12 * year(loss_date) + month(loss_date)) AS INTEGER) AS dev
FROM claim_payments
"""


# ---------------------------------------------------------------- triangles


def claims_triangle(spark: SparkSession, tables_dir: str, grain: str = "year") -> DataFrame:
    """Calendar-grid triangle of all classes, valued at the latest paid period."""
    return triangles.payments_triangle(payments(spark, tables_dir), grain, BY, valuation="all")


def incremental_triangle_yearly(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_date: _dt.date | None = None
) -> DataFrame:
    """Incremental paid by class, loss year and development year (calendar grid), also written as a dated CSV per class."""
    tri = materialize(claims_triangle(spark, tables_dir, "year"))
    write_triangle(tri, out_dir or work_dir(spark, "triangles"), "incremental", run_date or _dt.date.today(), BY)
    return triangles.incremental_triangle(tri, BY)


def incremental_triangle_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental paid by class, loss quarter and quarterly development (calendar grid)."""
    return triangles.incremental_triangle(claims_triangle(spark, tables_dir, "quarter"), BY)


def incremental_triangle_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental paid by class, loss month and development month (calendar grid)."""
    return triangles.incremental_triangle(claims_triangle(spark, tables_dir, "month"), BY)


def cumulative_triangle_yearly(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_date: _dt.date | None = None
) -> DataFrame:
    """Cumulative paid by class, loss year and development year (calendar grid), also written as a dated CSV per class."""
    tri = materialize(claims_triangle(spark, tables_dir, "year"))
    write_triangle(tri, out_dir or work_dir(spark, "triangles"), "cumulative", run_date or _dt.date.today(), BY)
    return triangles.cumulative_triangle(tri, BY)


def cumulative_triangle_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative paid by class, loss quarter and quarterly development (calendar grid)."""
    return triangles.cumulative_triangle(claims_triangle(spark, tables_dir, "quarter"), BY)


def cumulative_triangle_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative paid by class, loss month and development month (calendar grid)."""
    return triangles.cumulative_triangle(claims_triangle(spark, tables_dir, "month"), BY)


def _observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = triangles.triangle_cells(payments(spark, tables_dir), "year", BY)
    return triangles.observed_triangle(cells, BY, "year")


def incremental_triangle_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly incremental triangle on the grid of periods seen in each class."""
    return _observed(spark, tables_dir).select(*BY, "origin_idx", "origin", "dev", "incremental")


def cumulative_triangle_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cumulative triangle on the observed grid, gaps zero-filled only up-left."""
    return _observed(spark, tables_dir).select(*BY, "origin_idx", "origin", "dev", "cumulative")


def development_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative paid against development year for every loss year and class."""
    return triangles.development_curves(claims_triangle(spark, tables_dir, "year"), BY)


def triangle_wide_export(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_date: _dt.date | None = None
) -> DataFrame:
    """Write each class's cumulative and incremental yearly triangle as a dated wide CSV.

    Returns the written wide tables, tagged with ``value`` (``cumulative`` or
    ``incremental``), read back from the CSV output.
    """
    out_dir = out_dir or work_dir(spark, "triangles")
    run_date = run_date or _dt.date.today()
    tri = materialize(claims_triangle(spark, tables_dir, "year"))
    parts = []
    for value in ("cumulative", "incremental"):
        path = write_triangle(tri, out_dir, value, run_date, BY)
        # All columns are text, so that class names in folder names are not read as numbers.
        columns = [c for c in triangles.triangle_wide(tri, value, BY).drop("origin_idx", *BY).columns] + BY
        schema = ", ".join(f"`{c}` string" for c in columns)
        parts.append(spark.read.schema(schema).csv(path, header=True, nullValue="NA").withColumn("value", F.lit(value)))
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


_TRIANGLE_SQL = """
WITH p AS (
  SELECT statutory_class, {origin} AS o, {dev} AS d, {paid} AS pidx, coalesce(gross_paid, 0) AS amt
  FROM claim_payments WHERE loss_date IS NOT NULL AND paid_date IS NOT NULL
), v AS (SELECT max(pidx) AS v FROM p),
cells AS (SELECT statutory_class, o, d, sum(amt) AS inc FROM p WHERE d >= 0 GROUP BY statutory_class, o, d),
seg AS (SELECT statutory_class, min(o) AS f, max(o) AS l FROM p WHERE d >= 0 GROUP BY statutory_class),
origins AS (SELECT statutory_class, f, unnest(range(f, l + 1)) AS o FROM seg),
grid AS (SELECT statutory_class, o, unnest(range(0, v.v - f + 1)) AS d, v.v AS v FROM origins, v),
tri AS (
  SELECT g.statutory_class, g.o, g.d, g.o + g.d <= g.v AS is_past,
         CASE WHEN g.o + g.d <= g.v THEN c.inc END AS inc
  FROM grid g LEFT JOIN cells c
    ON g.statutory_class IS NOT DISTINCT FROM c.statutory_class AND g.o = c.o AND g.d = c.d
)
SELECT statutory_class, CAST(o AS INTEGER) AS origin_idx, {label} AS origin, CAST(d AS INTEGER) AS dev, is_past,
       {measure}
FROM tri
"""

_GRAIN_SQL = {
    "year": dict(
        origin="year(loss_date)",
        dev="year(paid_date) - year(loss_date)",
        paid="year(paid_date)",
        label="lpad(CAST(o AS VARCHAR), 4, '0')",
    ),
    "quarter": dict(
        origin="4 * year(loss_date) + quarter(loss_date) - 1",
        dev="CAST(floor(((12 * year(paid_date) + month(paid_date)) - (12 * year(loss_date) + month(loss_date))) / 3.0) AS INTEGER)",
        paid="4 * year(paid_date) + quarter(paid_date) - 1",
        label="lpad(CAST(o // 4 AS VARCHAR), 4, '0') || '-Q' || CAST(o % 4 + 1 AS VARCHAR)",
    ),
    "month": dict(
        origin="12 * year(loss_date) + month(loss_date) - 1",
        dev="(12 * year(paid_date) + month(paid_date)) - (12 * year(loss_date) + month(loss_date))",
        paid="12 * year(paid_date) + month(paid_date) - 1",
        label="lpad(CAST(o // 12 AS VARCHAR), 4, '0') || '-' || lpad(CAST(o % 12 + 1 AS VARCHAR), 2, '0')",
    ),
}
_INCREMENTAL = "CAST(inc AS DECIMAL(38,2)) AS incremental"
_CUMULATIVE = (
    "CAST(CASE WHEN is_past THEN sum(coalesce(inc, 0)) OVER "
    "(PARTITION BY statutory_class, o ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END "
    "AS DECIMAL(38,2)) AS cumulative"
)

INCREMENTAL_TRIANGLE_YEARLY_SQL = _TRIANGLE_SQL.format(measure=_INCREMENTAL, **_GRAIN_SQL["year"])
INCREMENTAL_TRIANGLE_QUARTERLY_SQL = _TRIANGLE_SQL.format(measure=_INCREMENTAL, **_GRAIN_SQL["quarter"])
INCREMENTAL_TRIANGLE_MONTHLY_SQL = _TRIANGLE_SQL.format(measure=_INCREMENTAL, **_GRAIN_SQL["month"])
CUMULATIVE_TRIANGLE_YEARLY_SQL = _TRIANGLE_SQL.format(measure=_CUMULATIVE, **_GRAIN_SQL["year"])
CUMULATIVE_TRIANGLE_QUARTERLY_SQL = _TRIANGLE_SQL.format(measure=_CUMULATIVE, **_GRAIN_SQL["quarter"])
CUMULATIVE_TRIANGLE_MONTHLY_SQL = _TRIANGLE_SQL.format(measure=_CUMULATIVE, **_GRAIN_SQL["month"])
_OBSERVED_SQL = """
WITH p AS (
  SELECT statutory_class, year(loss_date) AS o, year(paid_date) - year(loss_date) AS d, coalesce(gross_paid, 0) AS amt
  FROM claim_payments WHERE loss_date IS NOT NULL AND paid_date IS NOT NULL
), cells AS (SELECT statutory_class, o, d, sum(amt) AS inc FROM p GROUP BY statutory_class, o, d),
os AS (SELECT DISTINCT statutory_class, o FROM cells),
ds AS (SELECT DISTINCT statutory_class, d FROM cells),
grid AS (
  SELECT os.statutory_class, os.o, ds.d,
         dense_rank() OVER (PARTITION BY os.statutory_class ORDER BY os.o) AS r,
         dense_rank() OVER (PARTITION BY os.statutory_class ORDER BY ds.d) AS c,
         count(*) OVER (PARTITION BY os.statutory_class, os.o) AS n_devs
  FROM os JOIN ds ON os.statutory_class IS NOT DISTINCT FROM ds.statutory_class
), g AS (
  SELECT grid.*, cells.inc,
         bool_or(cells.inc IS NULL AND grid.r + grid.c > grid.n_devs + 1) OVER
           (PARTITION BY grid.statutory_class, grid.o ORDER BY grid.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dead,
         sum(coalesce(cells.inc, 0)) OVER
           (PARTITION BY grid.statutory_class, grid.o ORDER BY grid.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM grid LEFT JOIN cells
    ON grid.statutory_class IS NOT DISTINCT FROM cells.statutory_class AND grid.o = cells.o AND grid.d = cells.d
)
SELECT statutory_class, CAST(o AS INTEGER) AS origin_idx, lpad(CAST(o AS VARCHAR), 4, '0') AS origin,
       CAST(d AS INTEGER) AS dev, {measure}
FROM g
"""
INCREMENTAL_TRIANGLE_OBSERVED_SQL = _OBSERVED_SQL.format(measure="CAST(inc AS DECIMAL(38,2)) AS incremental")
CUMULATIVE_TRIANGLE_OBSERVED_SQL = _OBSERVED_SQL.format(
    measure="CAST(CASE WHEN NOT dead THEN running END AS DECIMAL(38,2)) AS cumulative"
)

DEVELOPMENT_CURVES_SQL = (
    "SELECT statutory_class, origin_idx, origin, dev, cumulative FROM ("
    + CUMULATIVE_TRIANGLE_YEARLY_SQL
    + ") t WHERE is_past"
)


# ---------------------------------------------------------------- chain ladder


def claims_model(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The yearly triangle of all classes, written once, and its fitted chain ladder."""
    tri = materialize(claims_triangle(spark, tables_dir, "year"))
    return tri, fit_and_keep(tri, BY)


def development_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted age-to-age factors and factors to ultimate per class."""
    return cl.development_factors(claims_triangle(spark, tables_dir, "year"), BY)


def chain_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest paid, ultimate and IBNR per class and loss year."""
    tri = claims_triangle(spark, tables_dir, "year")
    ladder = cl.chain_ladder(tri, cl.development_factors(tri, BY), BY)
    return ladder.select(*BY, "origin_idx", "latest", "cdf", "ultimate", "ibnr")


def pearson_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted increments and unscaled Pearson residuals on every past cell."""
    _, model = claims_model(spark, tables_dir)
    return model["residuals"].select(*BY, "origin_idx", "dev", "incremental", "fitted", "residual")


def dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale parameter, observation count and degrees of freedom per class."""
    _, model = claims_model(spark, tables_dir)
    return model["dispersion"]


def class_reserve_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment counts and totals per class beside the chain-ladder latest, ultimate and IBNR."""
    pay = payments(spark, tables_dir)
    head = pay.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("gross_paid"), F.lit(0)).cast("decimal(38,2)").alias("total_paid"),
    )
    tri = triangles.payments_triangle(pay, "year", BY, valuation="all")
    totals = cl.ladder_totals(cl.chain_ladder(tri, cl.development_factors(tri, BY), BY), BY)
    return join_keys(head, totals, BY, "left").select(*BY, "payments", "total_paid", "latest", "ultimate", "ibnr")


def chain_ladder_as_at_year_ends(
    spark: SparkSession, tables_dir: str, first_year: int = 2010, last_year: int = 2025
) -> DataFrame:
    """Chain-ladder totals per class as they stood at each year end.

    A payment's paid year is its origin plus its development, so the cells of all
    valuations come from one aggregation of the payments: each cell is repeated for
    the year ends on or after its paid year, and the valuation year joins the key.
    """
    _, ladder = _as_at_year_ends(payments(spark, tables_dir), first_year, last_year)
    return cl.ladder_totals(ladder, ["valuation_year", *BY])


def _as_at_year_ends(pay: DataFrame, first_year: int, last_year: int) -> tuple[DataFrame, DataFrame]:
    """The yearly cells of all payments, and the chain ladder per valuation year, class and origin."""
    cells = materialize(triangles.triangle_cells(pay, "year", BY))
    as_at = cells.withColumn("valuation_year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))).where(
        F.col("origin_idx") + F.col("dev") <= F.col("valuation_year")
    )
    by = ["valuation_year", *BY]
    tri = triangles.calendar_triangle(triangles.with_valuation(as_at, by, F.col("valuation_year")), by, "year")
    factors = cl.development_factors(tri, by)
    ladder = cl.chain_ladder(tri, factors, by)
    return cells, join_keys(ladder, factors.select(*by, F.col("dev").alias("last_dev"), "factor"), [*by, "last_dev"])


def reserve_development_by_origin(
    spark: SparkSession, tables_dir: str, first_year: int = 2010, last_year: int = 2025
) -> DataFrame:
    """Chain-ladder reserve per class and loss year as it stood at each year end."""
    _, ladder = _as_at_year_ends(payments(spark, tables_dir), first_year, last_year)
    return ladder.select("valuation_year", *BY, "origin_idx", "latest", "ultimate", "ibnr")


def actual_vs_expected_payments(
    spark: SparkSession, tables_dir: str, first_year: int = 2010, last_year: int = 2024
) -> DataFrame:
    """What the chain ladder expected at each year end to be paid in the next year, against what was paid."""
    cells, ladder = _as_at_year_ends(payments(spark, tables_dir), first_year, last_year)
    paid = cells.groupBy((F.col("origin_idx") + F.col("dev") - 1).cast("int").alias("valuation_year"), *BY, "origin_idx").agg(F.sum("incremental").alias("actual"))
    x = join_keys(ladder, paid, ["valuation_year", *BY, "origin_idx"], "left")
    x = x.withColumns({"expected": F.col("latest") * (F.col("factor") - 1), "actual": F.coalesce("actual", F.lit(0)).cast("decimal(38,2)")})
    return x.select("valuation_year", *BY, "origin_idx", "expected", "actual", (F.col("actual").cast("double") - F.col("expected")).alias("difference"))


def expected_payments_by_calendar_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that the chain ladder expects in each future calendar year, per class."""
    tri = materialize(claims_triangle(spark, tables_dir, "year"))
    factors = cl.development_factors(tri, BY)
    future = cl.expected_payments(tri, factors, cl.chain_ladder(tri, factors, BY), BY)
    year = (F.col("origin_idx") + F.col("dev")).cast("int").alias("calendar_year")
    return future.groupBy(*BY, year).agg(F.sum("incremental").alias("expected_paid"))


_LATEST_PAID_YEAR_SQL = (
    "SELECT max(year(paid_date)) AS v FROM claim_payments WHERE loss_date IS NOT NULL AND paid_date IS NOT NULL"
)

DEVELOPMENT_FACTORS_SQL = """
WITH t AS (""" + CUMULATIVE_TRIANGLE_YEARLY_SQL + """),
v AS (""" + _LATEST_PAID_YEAR_SQL + """),
x AS (
  SELECT t.statutory_class, t.origin_idx, t.dev, t.cumulative,
         lead(t.cumulative) OVER (PARTITION BY t.statutory_class, t.origin_idx ORDER BY t.dev) AS nxt,
         t.dev < v.v - t.origin_idx AS inner_cell
  FROM t, v
), s AS (
  SELECT statutory_class, dev,
         sum(CASE WHEN inner_cell THEN nxt END) AS num,
         sum(CASE WHEN inner_cell THEN cumulative END) AS den
  FROM x GROUP BY statutory_class, dev
), f AS (
  SELECT statutory_class, dev,
         CASE WHEN den IS NULL OR den = 0 THEN 1.0 ELSE num::DOUBLE / den::DOUBLE END AS factor
  FROM s
)
SELECT statutory_class, dev, factor,
       product(factor) OVER (PARTITION BY statutory_class ORDER BY dev DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
FROM f
"""

CHAIN_LADDER_SQL = """
WITH t AS (""" + CUMULATIVE_TRIANGLE_YEARLY_SQL + """),
v AS (""" + _LATEST_PAID_YEAR_SQL + """),
f AS (""" + DEVELOPMENT_FACTORS_SQL + """),
l AS (
  SELECT t.statutory_class, t.origin_idx, t.dev, t.cumulative::DOUBLE AS latest
  FROM t, v WHERE t.dev = v.v - t.origin_idx
)
SELECT l.statutory_class, l.origin_idx, l.latest, f.cdf, l.latest * f.cdf AS ultimate, l.latest * f.cdf - l.latest AS ibnr
FROM l LEFT JOIN f ON l.statutory_class IS NOT DISTINCT FROM f.statutory_class AND l.dev = f.dev
"""


EXPECTED_PAYMENTS_BY_CALENDAR_YEAR_SQL = f"""
WITH f AS ({DEVELOPMENT_FACTORS_SQL}), c AS ({CHAIN_LADDER_SQL}), v AS ({_LATEST_PAID_YEAR_SQL}),
p AS (
  SELECT c.statutory_class, c.origin_idx, f.dev, c.latest, f.factor,
         c.latest * product(f.factor) OVER (PARTITION BY c.statutory_class, c.origin_idx ORDER BY f.dev
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS following
  FROM c JOIN v ON true JOIN f ON c.statutory_class IS NOT DISTINCT FROM f.statutory_class AND f.dev >= v.v - c.origin_idx
), g AS (
  SELECT *, coalesce(lag(following) OVER (PARTITION BY statutory_class, origin_idx ORDER BY dev), latest) * (factor - 1) AS paid,
         max(dev) OVER (PARTITION BY statutory_class) AS last_dev
  FROM p
)
SELECT statutory_class, (origin_idx + dev + 1)::INTEGER AS calendar_year, sum(paid) AS expected_paid
FROM g WHERE dev < last_dev GROUP BY ALL
"""


PEARSON_RESIDUALS_SQL = """
WITH i AS (""" + INCREMENTAL_TRIANGLE_YEARLY_SQL + """),
f AS (""" + DEVELOPMENT_FACTORS_SQL + """),
u AS (SELECT statutory_class, origin_idx, ultimate FROM (""" + CHAIN_LADDER_SQL + """) c),
p AS (
  SELECT i.statutory_class, i.origin_idx, i.dev, coalesce(i.incremental, 0)::DOUBLE AS incremental,
         CASE WHEN f.cdf <> 0 THEN u.ultimate / f.cdf END AS fitted_cum
  FROM i
  LEFT JOIN u ON i.statutory_class IS NOT DISTINCT FROM u.statutory_class AND i.origin_idx = u.origin_idx
  LEFT JOIN f ON i.statutory_class IS NOT DISTINCT FROM f.statutory_class AND i.dev = f.dev
  WHERE i.is_past
), m AS (
  SELECT *, fitted_cum - coalesce(lag(fitted_cum) OVER (PARTITION BY statutory_class, origin_idx ORDER BY dev),
                                  CASE WHEN dev = 0 THEN 0.0 END) AS fitted
  FROM p
)
SELECT statutory_class, origin_idx, dev, incremental, fitted,
       CASE WHEN fitted <> 0 THEN (incremental - fitted) / sqrt(abs(fitted)) END AS residual
FROM m
"""

DISPERSION_SQL = """
WITH r AS (""" + PEARSON_RESIDUALS_SQL + """),
s AS (
  SELECT statutory_class, count(*)::INTEGER AS n_obs,
         max(origin_idx) - min(origin_idx) + 1 AS n_origins, max(dev) + 1 AS n_devs,
         coalesce(sum(residual * residual), 0.0) AS sum_sq
  FROM r GROUP BY statutory_class
)
SELECT statutory_class, n_obs, (n_obs - (n_origins + n_devs - 1))::INTEGER AS dof,
       CASE WHEN n_obs - (n_origins + n_devs - 1) > 0 THEN sum_sq / (n_obs - (n_origins + n_devs - 1)) END AS phi,
       CASE WHEN n_obs - (n_origins + n_devs - 1) > 0 THEN sqrt(n_obs / (n_obs - (n_origins + n_devs - 1))) END AS adjust
FROM s
"""


CLASS_RESERVE_OVERVIEW_SQL = """
WITH h AS (
  SELECT statutory_class, count(*) AS payments, CAST(coalesce(sum(gross_paid), 0) AS DECIMAL(38,2)) AS total_paid
  FROM claim_payments GROUP BY statutory_class
), c AS (
  SELECT statutory_class, sum(latest) AS latest, sum(ultimate) AS ultimate, sum(ibnr) AS ibnr
  FROM (""" + CHAIN_LADDER_SQL + """) l GROUP BY statutory_class
)
SELECT h.statutory_class, h.payments, h.total_paid, c.latest, c.ultimate, c.ibnr
FROM h LEFT JOIN c ON h.statutory_class IS NOT DISTINCT FROM c.statutory_class
"""


CHAIN_LADDER_AS_AT_YEAR_ENDS_SQL = """
WITH p AS (
  SELECT statutory_class, year(loss_date) AS o, year(paid_date) - year(loss_date) AS d, coalesce(gross_paid, 0) AS amt
  FROM claim_payments WHERE loss_date IS NOT NULL AND paid_date IS NOT NULL
), e AS (SELECT unnest(range(2010, 2026)) AS e),
k AS (SELECT e.e, p.* FROM p, e WHERE p.o + p.d <= e.e AND p.d >= 0),
cells AS (SELECT e, statutory_class, o, d, sum(amt) AS inc FROM k GROUP BY e, statutory_class, o, d),
seg AS (SELECT e, statutory_class, min(o) AS f, max(o) AS l FROM k GROUP BY e, statutory_class),
origins AS (SELECT e, statutory_class, f, unnest(range(f, l + 1)) AS o FROM seg),
grid AS (SELECT e, statutory_class, o, unnest(range(0, e - f + 1)) AS d FROM origins),
tri AS (
  SELECT g.e, g.statutory_class, g.o, g.d,
         CASE WHEN g.o + g.d <= g.e THEN sum(coalesce(c.inc, 0)) OVER
           (PARTITION BY g.e, g.statutory_class, g.o ORDER BY g.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum
  FROM grid g LEFT JOIN cells c
    ON g.e = c.e AND g.statutory_class IS NOT DISTINCT FROM c.statutory_class AND g.o = c.o AND g.d = c.d
), x AS (
  SELECT *, lead(cum) OVER (PARTITION BY e, statutory_class, o ORDER BY d) AS nxt, d < e - o AS inner_cell FROM tri
), s AS (
  SELECT e, statutory_class, d, sum(CASE WHEN inner_cell THEN nxt END) AS num, sum(CASE WHEN inner_cell THEN cum END) AS den
  FROM x GROUP BY e, statutory_class, d
), f AS (
  SELECT e, statutory_class, d,
         product(CASE WHEN den IS NULL OR den = 0 THEN 1.0 ELSE num::DOUBLE / den::DOUBLE END) OVER
           (PARTITION BY e, statutory_class ORDER BY d DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
  FROM s
), l AS (
  SELECT t.e, t.statutory_class, t.cum::DOUBLE AS latest, f.cdf
  FROM tri t JOIN f ON t.e = f.e AND t.statutory_class IS NOT DISTINCT FROM f.statutory_class AND t.d = f.d
  WHERE t.d = t.e - t.o
)
SELECT CAST(e AS INTEGER) AS valuation_year, statutory_class,
       sum(latest) AS latest, sum(latest * cdf) AS ultimate, sum(latest * cdf - latest) AS ibnr
FROM l GROUP BY e, statutory_class
"""


# ---------------------------------------------------------------- insights


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total paid, average days to pay and number of payment rows."""
    return insights.portfolio_kpis(payments(spark, tables_dir))


def claims_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows per class, most first."""
    return insights.count_by_class(payments(spark, tables_dir), BY).select(*BY, "claims", "position")


def paid_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total paid per class in units and millions, smallest first."""
    return insights.paid_by_class(payments(spark, tables_dir), BY).select(
        *BY, "total_paid", "total_paid_millions", "position"
    )


def payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, minimum, maximum and 75th percentile per class, in millions to 2 places."""
    return insights.payment_summary(payments(spark, tables_dir), BY)


def payment_summary_unscaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics in currency units, unrounded."""
    return insights.payment_summary(payments(spark, tables_dir), BY, scale=None, digits=None)


def payment_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics with approximate median and 75th percentile (rank error 1e-4)."""
    return insights.payment_summary(payments(spark, tables_dir), BY, scale=None, digits=None, accuracy=10_000)


def statutory_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct classes exactly as stored."""
    return insights.classes(payments(spark, tables_dir), BY)


def loss_years_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss years present per class with the class's first and last."""
    return insights.loss_years(payments(spark, tables_dir), BY)


def insights_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report as display text."""
    return insights.insights_report_text(payments(spark, tables_dir), BY)


PREVIEW_TIEBREAK = ("claim_no", "loss_date", "paid_date", "gross_paid", "statutory_class", "branch", "remarks")


def payments_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page of fifteen payments, latest posted first."""
    order = [F.col("recorded_at").desc(), *[F.col(c).asc_nulls_first() for c in PREVIEW_TIEBREAK]]
    return insights.preview(payments(spark, tables_dir), order, n=15)


PAYMENTS_PREVIEW_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY recorded_at DESC, claim_no ASC NULLS FIRST, loss_date ASC NULLS FIRST,
                                 paid_date ASC NULLS FIRST, gross_paid ASC NULLS FIRST, statutory_class ASC NULLS FIRST,
                                 branch ASC NULLS FIRST, remarks ASC NULLS FIRST) AS INTEGER) AS position, *
  FROM claim_payments
) t WHERE position <= 15
"""

PORTFOLIO_KPIS_SQL = """
SELECT CAST(coalesce(sum(gross_paid), 0) AS DECIMAL(38,2)) AS total_gross_paid,
       avg(CASE WHEN loss_date IS NOT NULL AND paid_date IS NOT NULL THEN paid_date - loss_date END)::DOUBLE AS avg_days_to_pay,
       count(*) AS total_claims
FROM claim_payments
"""

CLAIMS_BY_CLASS_SQL = """
SELECT statutory_class, count(*) AS claims,
       CAST(row_number() OVER (ORDER BY count(*) DESC, statutory_class ASC NULLS LAST) AS INTEGER) AS position
FROM claim_payments GROUP BY statutory_class
"""

PAID_BY_CLASS_SQL = """
SELECT statutory_class, CAST(sum(gross_paid) AS DECIMAL(38,2)) AS total_paid,
       sum(gross_paid)::DOUBLE / 1000000 AS total_paid_millions,
       CAST(row_number() OVER (ORDER BY sum(gross_paid) ASC, statutory_class ASC NULLS LAST) AS INTEGER) AS position
FROM claim_payments WHERE gross_paid IS NOT NULL GROUP BY statutory_class
"""

PAYMENT_SUMMARY_UNSCALED_SQL = """
SELECT statutory_class, avg(gross_paid::DOUBLE) AS mean,
       quantile_cont(gross_paid::DOUBLE, 0.5) AS median,
       min(gross_paid) AS minimum, max(gross_paid) AS maximum,
       quantile_cont(gross_paid::DOUBLE, 0.75) AS p75
FROM claim_payments WHERE gross_paid IS NOT NULL GROUP BY statutory_class
"""

PAYMENT_SUMMARY_SQL = """
SELECT statutory_class,
       round_even(avg(gross_paid::DOUBLE) / 1e6, 2) AS mean_m,
       round_even(quantile_cont(gross_paid::DOUBLE, 0.5) / 1e6, 2) AS median_m,
       round_even(min(gross_paid)::DOUBLE / 1e6, 2) AS min_m,
       round_even(max(gross_paid)::DOUBLE / 1e6, 2) AS max_m,
       round_even(quantile_cont(gross_paid::DOUBLE, 0.75) / 1e6, 2) AS p75_m
FROM claim_payments WHERE gross_paid IS NOT NULL GROUP BY statutory_class
"""

STATUTORY_CLASSES_SQL = "SELECT DISTINCT statutory_class FROM claim_payments"

LOSS_YEARS_BY_CLASS_SQL = """
SELECT statutory_class, loss_year,
       min(loss_year) OVER (PARTITION BY statutory_class) AS first_loss_year,
       max(loss_year) OVER (PARTITION BY statutory_class) AS last_loss_year
FROM (SELECT DISTINCT statutory_class, CAST(year(loss_date) AS INTEGER) AS loss_year
      FROM claim_payments WHERE loss_date IS NOT NULL) t
"""


# ---------------------------------------------------------------- valuation extracts


def valuation_extract_quarterly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarterly row-level extract, written as the ``valuation_data_quarterly`` CSV folder."""
    extract = valuation.valuation_quarterly(payments(spark, tables_dir))
    write_valuation(extract, out_dir or work_dir(spark, "valuation"), "quarter")
    return extract


def valuation_extract_monthly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly row-level extract, written as the ``valuation_data_monthly`` CSV folder."""
    extract = valuation.valuation_monthly(payments(spark, tables_dir))
    write_valuation(extract, out_dir or work_dir(spark, "valuation"), "month")
    return extract


VALUATION_EXTRACT_QUARTERLY_SQL = """
SELECT CASE WHEN loss_date IS NOT NULL THEN 'Q' || CAST(quarter(loss_date) AS VARCHAR) || '-' || lpad(CAST(year(loss_date) AS VARCHAR), 4, '0') END AS acc_quarters,
       gross_paid,
       CAST(floor(((12 * year(paid_date) + month(paid_date)) - (12 * year(loss_date) + month(loss_date))) / 3.0) AS INTEGER) AS dev_period
FROM claim_payments
"""

VALUATION_EXTRACT_MONTHLY_SQL = """
WITH m AS (SELECT min(year(loss_date)) AS y, min(month(loss_date)) AS mo FROM claim_payments WHERE loss_date IS NOT NULL)
SELECT CAST(12 * (year(loss_date) - m.y) + month(loss_date) - m.mo + 1 AS INTEGER) AS acc_months,
       gross_paid,
       CAST(floor((paid_date - loss_date) / 30.4375) + 1 AS INTEGER) AS dev_period
FROM claim_payments, m
"""


# ---------------------------------------------------------------- outliers


def outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class fence from the exact 15th and 85th percentiles."""
    return cohorts.outlier_fences(payments(spark, tables_dir), BY)


def outlier_fences_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class fence from approximate percentiles (rank error 1e-4)."""
    return cohorts.outlier_fences(payments(spark, tables_dir), BY, accuracy=10_000)


def remove_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments inside their class's fence, NULL amounts dropped."""
    return cohorts.trim_cohort(payments(spark, tables_dir), BY)


OUTLIER_FENCES_SQL = """
SELECT statutory_class, q15, q85, q15 - 1.5 * (q85 - q15) AS lower, q85 + 1.5 * (q85 - q15) AS upper
FROM (SELECT statutory_class, quantile_cont(gross_paid::DOUBLE, 0.15) AS q15, quantile_cont(gross_paid::DOUBLE, 0.85) AS q85
      FROM claim_payments WHERE gross_paid IS NOT NULL GROUP BY statutory_class) t
"""

REMOVE_OUTLIERS_SQL = """
WITH f AS (""" + OUTLIER_FENCES_SQL + """)
SELECT p.* FROM claim_payments p JOIN f ON p.statutory_class IS NOT DISTINCT FROM f.statutory_class
WHERE p.gross_paid IS NOT NULL AND p.gross_paid::DOUBLE BETWEEN f.lower AND f.upper
"""
