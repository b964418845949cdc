"""Jobs over reported triangle cells (the ``loss_triangles`` table).

Regulatory returns send incremental paid amounts per segment (insurer and class),
origin year and development year.  Cells sent in several rows add up, NULL amounts
count as 0 and a NULL segment is a segment of its own.  Each segment is valued at its
largest ``origin_year + dev``.  Thousands of segments are fitted and bootstrapped in
one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runoff.functions.keys import join_keys
from runoff.operators import bootstrap as boot
from runoff.operators import chain_ladder as cl
from runoff.operators import diagnostics, margins, triangles
from runoff.plans.model import fit_and_keep
from runoff.session import materialize, work_dir
from runoff.sources.sinks import write_table
from runoff.sources.tables import LOSS_TRIANGLES, read_table

BY = ["segment"]
REPLICATES = 999
SEED = 0


def segment_cells(cells: DataFrame) -> DataFrame:
    """Reported rows summed per segment, origin and dev, valued per segment."""
    summed = cells.groupBy(*BY, F.col("origin_year").alias("origin_idx"), "dev").agg(
        F.sum(F.coalesce(F.col("incremental"), F.lit(0))).cast("decimal(38,2)").alias("incremental"),
        F.max(F.col("origin_year") + F.col("dev")).alias("paid_idx"),
    )
    return summed.withColumn("valuation_idx", F.max("paid_idx").over(Window.partitionBy(*BY)).cast("int"))


def segment_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-grid triangle of every reported segment."""
    return triangles.calendar_triangle(segment_cells(read_table(spark, tables_dir, LOSS_TRIANGLES)), BY, "year")


def segment_cumulative_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative triangles of every segment on a full calendar grid."""
    tri = segment_triangle(spark, tables_dir)
    return tri.select(*BY, F.col("origin_idx").alias("origin_year"), "dev", "is_past", "cumulative")


def segment_development_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Development factors and factors to ultimate for every segment."""
    return cl.development_factors(segment_triangle(spark, tables_dir), BY)


def segment_chain_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest, ultimate and IBNR per segment and origin year."""
    tri = segment_triangle(spark, tables_dir)
    ladder = cl.chain_ladder(tri, cl.development_factors(tri, BY), BY)
    return ladder.select(*BY, F.col("origin_idx").alias("origin_year"), "latest", "cdf", "ultimate", "ibnr")


def segment_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale parameter and degrees of freedom per segment."""
    return cl.fit(segment_triangle(spark, tables_dir), BY)["dispersion"]


def _segment_bootstrap(spark: SparkSession, tables_dir: str, lists: list[str]) -> tuple[dict[str, DataFrame], DataFrame]:
    tri = materialize(segment_triangle(spark, tables_dir))
    model = fit_and_keep(tri, BY)
    return model, boot.bootstrap_reserves(tri, BY, REPLICATES, SEED, model=model, packed=lists)


def segment_bootstrap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-ladder IBNR and bootstrap statistics of the total IBNR per segment."""
    model, samples = _segment_bootstrap(spark, tables_dir, ["totals"])
    summary = margins.reserve_summary(samples, BY)
    totals = cl.ladder_totals(model["ladder"], BY).select(*BY, F.col("ibnr").alias("cl_ibnr"))
    out = join_keys(summary, totals, BY, "left")
    return out.select(*BY, "latest", "cl_ibnr", "mean_ibnr", "sd_ibnr", "ibnr_75", "ibnr_95")


def segment_risk_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both 75% risk margins per segment."""
    samples = materialize(_segment_bootstrap(spark, tables_dir, ["totals", "ibnr"])[1])
    return margins.risk_margins(margins.reserve_summary(samples, BY), margins.origin_quantiles(samples, BY), BY)


def next_year_range_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where every segment's latest year of payments fell in the range bootstrapped a year earlier.

    Writes the share of segments at or below the 50%, 75% and 95% levels of their ranges to
    ``range_coverage`` below ``out_dir``.
    """
    tri = materialize(segment_triangle(spark, tables_dir))
    before = triangles.period_earlier(tri)
    model = fit_and_keep(before, BY)
    samples = boot.bootstrap_reserves(before, BY, REPLICATES, SEED, model=model, next_period=True, packed=["totals"])
    tested = materialize(diagnostics.next_period_backtest(tri, model, samples, BY))
    write_table(diagnostics.range_coverage(tested), f"{(out_dir or work_dir(spark, 'range-backtest')).rstrip('/')}/range_coverage")
    return tested.withColumnRenamed("valuation_idx", "year")


def market_factor_reserves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserve of every segment on its own factors and on those of its class over all insurers.

    The class is the text after the segment's first slash; segments without one share the
    class NULL.
    """
    slash = F.instr("segment", "/")
    class_name = F.when(slash > 0, F.expr("substring(segment, instr(segment, '/') + 1)"))
    tri = materialize(segment_triangle(spark, tables_dir).withColumn("class_name", class_name))
    own = cl.chain_ladder(tri, cl.development_factors(tri, BY), BY).withColumn("class_name", class_name)
    market = cl.development_factors(tri, BY, pool="class_name").select("class_name", F.col("dev").alias("last_dev"), F.col("cdf").alias("market_cdf"))
    x = join_keys(own, market, ["class_name", "last_dev"])
    return x.groupBy(*BY, "class_name").agg(
        F.sum("latest").alias("latest"),
        F.sum("ibnr").alias("ibnr_own"),
        F.sum(F.col("latest") * (F.col("market_cdf") - 1)).alias("ibnr_market"),
    )


def segment_prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mack's standard errors of every segment's reserve, per origin year and in total."""
    tri = materialize(segment_triangle(spark, tables_dir))
    factors = cl.development_factors(tri, BY)
    errors = cl.prediction_errors(tri, factors, cl.chain_ladder(tri, factors, BY), BY)
    return errors.withColumnRenamed("origin_idx", "origin_year")


def segment_tail_reserves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserve of every segment including payments after its last observed development year."""
    tri = materialize(segment_triangle(spark, tables_dir))
    factors = cl.development_factors(tri, BY)
    totals = join_keys(cl.ladder_totals(cl.chain_ladder(tri, factors, BY), BY), cl.tail_factors(factors, BY), BY)
    with_tail = F.col("ultimate") * F.col("tail_factor") - F.col("latest")
    return totals.select(*BY, "fitted_devs", "tail_factor", "latest", "ibnr", with_tail.alias("ibnr_with_tail"))


SEGMENT_CUMULATIVE_TRIANGLES_SQL = """
WITH c AS (
  SELECT segment, origin_year AS o, dev AS d, sum(coalesce(incremental, 0)) AS inc
  FROM loss_triangles GROUP BY segment, origin_year, dev
), seg AS (
  SELECT segment, min(o) AS f, max(o) AS l, max(o + d) AS v FROM c GROUP BY segment
), origins AS (SELECT segment, f, v, unnest(range(f, l + 1)) AS o FROM seg),
grid AS (SELECT segment, o, v, unnest(range(0, v - f + 1)) AS d FROM origins),
tri AS (
  SELECT g.segment, g.o, g.d, g.o + g.d <= g.v AS is_past, c.inc
  FROM grid g LEFT JOIN c ON g.segment IS NOT DISTINCT FROM c.segment AND g.o = c.o AND g.d = c.d
)
SELECT segment, CAST(o AS INTEGER) AS origin_year, CAST(d AS INTEGER) AS dev, is_past,
       CAST(CASE WHEN is_past THEN sum(coalesce(inc, 0)) OVER
         (PARTITION BY segment, o ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS DECIMAL(38,2)) AS cumulative
FROM tri
"""

SEGMENT_DEVELOPMENT_FACTORS_SQL = """
WITH t AS (""" + SEGMENT_CUMULATIVE_TRIANGLES_SQL + """),
v AS (SELECT segment, max(origin_year + dev) AS v FROM t WHERE is_past GROUP BY segment),
x AS (
  SELECT t.segment, t.origin_year, t.dev, t.cumulative,
         lead(t.cumulative) OVER (PARTITION BY t.segment, t.origin_year ORDER BY t.dev) AS nxt,
         t.dev < v.v - t.origin_year AS inner_cell
  FROM t JOIN v ON t.segment IS NOT DISTINCT FROM v.segment
), s AS (
  SELECT segment, dev,
         sum(CASE WHEN inner_cell THEN nxt END) AS num,
         sum(CASE WHEN inner_cell THEN cumulative END) AS den
  FROM x GROUP BY segment, dev
), f AS (
  SELECT segment, dev, CASE WHEN den IS NULL OR den = 0 THEN 1.0 ELSE num::DOUBLE / den::DOUBLE END AS factor FROM s
)
SELECT segment, dev, factor,
       product(factor) OVER (PARTITION BY segment ORDER BY dev DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
FROM f
"""

_SEGMENT_LADDER_SQL = f"""
t AS ({SEGMENT_CUMULATIVE_TRIANGLES_SQL}),
f AS ({SEGMENT_DEVELOPMENT_FACTORS_SQL}),
l AS (SELECT segment, origin_year, max(dev) AS d, arg_max(cumulative, dev)::DOUBLE AS latest FROM t WHERE is_past GROUP BY ALL),
c AS (
  SELECT l.*, f.cdf, latest * cdf AS ultimate, latest * cdf - latest AS ibnr
  FROM l JOIN f ON l.segment IS NOT DISTINCT FROM f.segment AND l.d = f.dev
)"""

MARKET_FACTOR_RESERVES_SQL = f"""
WITH {_SEGMENT_LADDER_SQL},
k AS (SELECT DISTINCT segment, CASE WHEN contains(segment, '/') THEN substr(segment, strpos(segment, '/') + 1) END AS class_name FROM t),
n AS (
  SELECT k.class_name, a.dev, sum(b.cumulative)::DOUBLE AS num, sum(CASE WHEN b.dev IS NOT NULL THEN a.cumulative END)::DOUBLE AS den
  FROM t a JOIN k ON a.segment IS NOT DISTINCT FROM k.segment
  LEFT JOIN t b ON a.segment IS NOT DISTINCT FROM b.segment AND a.origin_year = b.origin_year AND b.dev = a.dev + 1 AND b.is_past
  GROUP BY ALL
), m AS (
  SELECT class_name, dev, product(CASE WHEN den IS NULL OR den = 0 THEN 1.0 ELSE num / den END) OVER
    (PARTITION BY class_name ORDER BY dev DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
  FROM n
)
SELECT c.segment, k.class_name, sum(c.latest) AS latest, sum(c.ibnr) AS ibnr_own, sum(c.latest * (m.cdf - 1)) AS ibnr_market
FROM c JOIN k ON c.segment IS NOT DISTINCT FROM k.segment
JOIN m ON k.class_name IS NOT DISTINCT FROM m.class_name AND c.d = m.dev
GROUP BY ALL
"""

SEGMENT_TAIL_RESERVES_SQL = f"""
WITH {_SEGMENT_LADDER_SQL},
j AS (SELECT segment, max(dev) AS j FROM f GROUP BY segment),
r AS (
  SELECT f.segment, j.j, count(*) FILTER (ok)::INTEGER AS n,
         regr_slope(ln(factor - 1), dev) FILTER (ok) AS b, regr_intercept(ln(factor - 1), dev) FILTER (ok) AS a
  FROM (SELECT *, factor > 1.0001 AND dev < max(dev) OVER (PARTITION BY segment) AS ok FROM f) f
  JOIN j ON f.segment IS NOT DISTINCT FROM j.segment GROUP BY ALL
), g AS (
  SELECT segment, n, b, product(1 + exp(a + b * k)) AS tail
  FROM (SELECT *, unnest(range(j, j + 100)) AS k FROM r) GROUP BY ALL
), u AS (SELECT segment, n, CASE WHEN n >= 3 AND b <= -0.01 AND tail <= 2 THEN tail ELSE 1 END AS tail FROM g)
SELECT c.segment, u.n AS fitted_devs, u.tail AS tail_factor, sum(latest) AS latest, sum(ibnr) AS ibnr, sum(ultimate) * u.tail - sum(latest) AS ibnr_with_tail
FROM c JOIN u ON c.segment IS NOT DISTINCT FROM u.segment GROUP BY c.segment, u.n, u.tail
"""
