"""Jobs over requested reserving runs (the ``reserve_runs`` table).

A run names a class, a loss-year range, whether to trim outliers, a margin method,
a number of replicates and a starting draw key.  All runs are evaluated in one plan
with ``run_id`` as the segment key: the payments are joined once to the (broadcast)
runs table, and every later step groups by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.functions.keys import join_keys
from runoff.functions.periods import PERIODS_PER_YEAR
from runoff.operators import chain_ladder as cl
from runoff.operators import cohorts, margins, triangles
from runoff.plans.claims import payments
from runoff.plans.reserving import margin_job
from runoff.session import materialize, work_dir
from runoff.sources.tables import RESERVE_RUNS, read_table

RUN = ["run_id"]
# Run settings carried as part of the segment key; each is constant within a run.
RUN_KEY = ["run_id", "margin_method", "replicates", "draw_key"]


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requested runs."""
    return read_table(spark, tables_dir, RESERVE_RUNS)


def select_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of every run's class and loss-year range, tagged with the run."""
    return cohorts.select_runs_cohort(payments(spark, tables_dir), runs(spark, tables_dir))


def _cohort(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    r = runs(spark, tables_dir)
    cohort = cohorts.select_runs_cohort(payments(spark, tables_dir), r)
    settings = r.select(*RUN_KEY, "outlier_option")
    return join_keys(cohort, settings, RUN), r


def runs_outlier_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fence of every run's cohort with the number of payments it keeps and removes."""
    cohort, r = _cohort(spark, tables_dir)
    fences = cohorts.outlier_fences(cohort, RUN)
    x = join_keys(cohort.select(*RUN, "gross_paid"), fences.select(*RUN, "lower", "upper"), RUN, "left")
    inside = F.col("gross_paid").isNotNull() & F.col("gross_paid").cast("double").between(F.col("lower"), F.col("upper"))
    counts = x.groupBy(*RUN).agg(F.count_if(inside).alias("kept"), F.count(F.lit(1)).alias("_rows"))
    out = join_keys(r.select(*RUN), fences, RUN, "left")
    out = join_keys(out, counts, RUN, "left")
    return out.select(
        *RUN,
        "q15",
        "q85",
        "lower",
        "upper",
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - F.coalesce(F.col("kept"), F.lit(0))).cast("bigint").alias("removed"),
    )


def trimmed_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's cohort, trimmed to its fence when the run asks for it."""
    cohort, _ = _cohort(spark, tables_dir)
    trim = cohort.where(F.col("outlier_option") == "remove")
    keep = cohort.where(F.col("outlier_option") != "remove")
    return keep.unionByName(cohorts.trim_cohort(trim, RUN))


def runs_cells(pay: DataFrame, r: DataFrame, grain: str) -> DataFrame:
    """Triangle cells of every run in ``r`` with all payments of its class and loss years.

    Payments are summed per class first, so they are never repeated for the runs that share them.
    """
    cells = triangles.triangle_cells(pay, grain, "statutory_class")
    year = F.floor(F.col("origin_idx") / PERIODS_PER_YEAR[grain])
    in_range = (year >= F.col("first_loss_year")) & (F.col("last_loss_year").isNull() | (year <= F.col("last_loss_year")))
    return cells.join(r, "statutory_class").where(in_range).drop("statutory_class", "first_loss_year", "last_loss_year")


def _triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    pay, r = payments(spark, tables_dir), runs(spark, tables_dir)
    remove = F.col("outlier_option") == "remove"
    settings = r.select(*RUN_KEY, "statutory_class", "first_loss_year", "last_loss_year", "outlier_option")
    whole = runs_cells(pay, settings.where(~remove).drop("outlier_option"), "year")
    trimmed = cohorts.trim_cohort(cohorts.select_runs_cohort(pay, r.where(remove)), RUN)
    cells = triangles.triangle_cells(trimmed, "year", RUN)
    both = whole.unionByName(join_keys(cells, settings.where(remove).select(*RUN_KEY), RUN))
    return triangles.calendar_triangle(triangles.with_valuation(materialize(both), RUN_KEY, "segment"), RUN_KEY, "year")


def runs_period_triangles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarterly and monthly triangles of every run's class and loss years, outliers included.

    Writes each triangle as a wide CSV, one folder per run id and run date.
    """
    out_dir = (out_dir or work_dir(spark, "run-triangles")).rstrip("/")
    key = [*RUN, "run_date"]
    r = runs(spark, tables_dir).select(*key, "statutory_class", "first_loss_year", "last_loss_year")
    parts = []
    for grain, name in (("quarter", "quarterly"), ("month", "monthly")):
        cells = triangles.with_valuation(materialize(runs_cells(payments(spark, tables_dir), r, grain)), key, "segment")
        tri = materialize(triangles.calendar_triangle(cells, key, grain))
        for value in ("incremental", "cumulative"):
            wide = triangles.triangle_wide(tri, value, key).drop("origin_idx")
            wide.write.partitionBy(*key).csv(f"{out_dir}/{value}_triangle_{name}", header=True, nullValue="NA")
        parts.append(tri.select(*RUN, F.lit(name).alias("grain"), "origin_idx", "origin", "dev", "is_past", "incremental", "cumulative"))
    return parts[0].unionByName(parts[1])


def runs_cumulative_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cumulative triangle of every run's cohort."""
    return _triangle(spark, tables_dir).select(*RUN, "origin_idx", "dev", "is_past", "cumulative")


def runs_chain_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-ladder reserve per run and loss year."""
    tri = _triangle(spark, tables_dir)
    ladder = cl.chain_ladder(tri, cl.development_factors(tri, RUN_KEY), RUN_KEY)
    return ladder.select(*RUN, "origin_idx", "latest", "cdf", "ultimate", "ibnr")


def runs_risk_margin(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Risk margins for every run with its own replicates, draw key and margin method.

    Bootstrap runs give the diversified and summed margins, flat runs the three rows
    of the flat load.  Runs with an empty cohort or an undefined bootstrap keep their
    rows with a NULL value.  Each run's rows are written as CSV under a folder named
    by run id and run date.
    """
    job = margin_job(
        trimmed_cohort(spark, tables_dir), RUN_KEY, replicates=F.col("replicates"), seed=F.col("draw_key")
    )
    summary = job["summary"]
    quantile_rows = job["margins"].where(F.col("margin_method") == "bootstrap").select(*RUN, "description", "value")
    flat_rows = margins.flat_risk_margin(summary.where(F.col("margin_method") == "flat"), RUN_KEY).select(
        *RUN, F.col("metric").alias("description"), "value"
    )
    computed = quantile_rows.unionByName(flat_rows)
    wanted = runs(spark, tables_dir).select(
        *RUN,
        "run_date",
        F.explode(
            F.when(F.col("margin_method") == "flat", F.array(*[F.lit(x) for x in margins.FLAT_ROWS])).otherwise(
                F.array(F.lit(margins.DIVERSIFIED), F.lit(margins.SUMMED))
            )
        ).alias("description"),
    )
    out = join_keys(wanted, computed, [*RUN, "description"], "left")
    path = out_dir or work_dir(spark, "runs-risk-margin")
    (
        out.withColumn("run", F.concat_ws("_", F.col("run_id").cast("string"), F.col("run_date").cast("string")))
        .select("run", *RUN, "description", "value")
        .write.mode("errorifexists")
        .partitionBy("run")
        .csv(path, header=True, nullValue="NA")
    )
    return out.select(*RUN, "description", "value")



SELECT_COHORT_SQL = """
SELECT r.run_id, p.*
FROM claim_payments p JOIN reserve_runs r
  ON p.statutory_class = r.statutory_class
 AND year(p.loss_date) >= r.first_loss_year
 AND (r.last_loss_year IS NULL OR year(p.loss_date) <= r.last_loss_year)
"""

RUNS_OUTLIER_FENCES_SQL = """
WITH c AS (""" + SELECT_COHORT_SQL + """),
q AS (
  SELECT run_id, quantile_cont(gross_paid::DOUBLE, 0.15) AS q15, quantile_cont(gross_paid::DOUBLE, 0.85) AS q85
  FROM c WHERE gross_paid IS NOT NULL GROUP BY run_id
),
f AS (SELECT run_id, q15, q85, q15 - 1.5 * (q85 - q15) AS lower, q85 + 1.5 * (q85 - q15) AS upper FROM q),
k AS (
  SELECT c.run_id,
         count(*) FILTER (WHERE c.gross_paid IS NOT NULL AND c.gross_paid::DOUBLE BETWEEN f.lower AND f.upper) AS kept,
         count(*) AS n
  FROM c LEFT JOIN f ON c.run_id = f.run_id GROUP BY c.run_id
)
SELECT r.run_id, f.q15, f.q85, f.lower, f.upper,
       coalesce(k.kept, 0)::BIGINT AS kept, (coalesce(k.n, 0) - coalesce(k.kept, 0))::BIGINT AS removed
FROM reserve_runs r LEFT JOIN f ON r.run_id = f.run_id LEFT JOIN k ON r.run_id = k.run_id
"""

RUNS_CUMULATIVE_TRIANGLES_SQL = """
WITH c AS (
  SELECT r.run_id, r.outlier_option, p.loss_date, p.paid_date, p.gross_paid
  FROM claim_payments p JOIN reserve_runs r
    ON p.statutory_class = r.statutory_class
   AND year(p.loss_date) >= r.first_loss_year
   AND (r.last_loss_year IS NULL OR year(p.loss_date) <= r.last_loss_year)
), q AS (
  SELECT run_id, quantile_cont(gross_paid::DOUBLE, 0.15) AS q15, quantile_cont(gross_paid::DOUBLE, 0.85) AS q85
  FROM c WHERE gross_paid IS NOT NULL GROUP BY run_id
), t AS (
  SELECT c.* FROM c LEFT JOIN q ON c.run_id = q.run_id
  WHERE c.outlier_option <> 'remove'
     OR (c.gross_paid IS NOT NULL
         AND c.gross_paid::DOUBLE BETWEEN q.q15 - 1.5 * (q.q85 - q.q15) AND q.q85 + 1.5 * (q.q85 - q.q15))
), p AS (
  SELECT run_id, year(loss_date) AS o, year(paid_date) - year(loss_date) AS d, year(paid_date) AS py,
         coalesce(gross_paid, 0) AS amt
  FROM t WHERE loss_date IS NOT NULL AND paid_date IS NOT NULL AND year(paid_date) >= year(loss_date)
), cells AS (SELECT run_id, o, d, sum(amt) AS inc FROM p GROUP BY run_id, o, d),
seg AS (SELECT run_id, min(o) AS f, max(o) AS l, max(py) AS v FROM p GROUP BY run_id),
origins AS (SELECT run_id, f, v, unnest(range(f, l + 1)) AS o FROM seg),
grid AS (SELECT run_id, o, v, unnest(range(0, v - f + 1)) AS d FROM origins)
SELECT g.run_id, CAST(g.o AS INTEGER) AS origin_idx, CAST(g.d AS INTEGER) AS dev, g.o + g.d <= g.v AS is_past,
       CAST(CASE WHEN g.o + g.d <= g.v THEN sum(coalesce(c.inc, 0)) OVER
         (PARTITION BY g.run_id, g.o ORDER BY g.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS DECIMAL(38,2))
         AS cumulative
FROM grid g LEFT JOIN cells c ON g.run_id = c.run_id AND g.o = c.o AND g.d = c.d
"""

RUNS_CHAIN_LADDER_SQL = """
WITH t AS (""" + RUNS_CUMULATIVE_TRIANGLES_SQL + """),
v AS (SELECT run_id, max(origin_idx + dev) AS v FROM t WHERE is_past GROUP BY run_id),
x AS (
  SELECT t.run_id, t.origin_idx, t.dev, t.cumulative, v.v,
         lead(t.cumulative) OVER (PARTITION BY t.run_id, t.origin_idx ORDER BY t.dev) AS nxt,
         t.dev < v.v - t.origin_idx AS inner_cell
  FROM t JOIN v ON t.run_id = v.run_id
), s AS (
  SELECT run_id, dev, sum(CASE WHEN inner_cell THEN nxt END) AS num, sum(CASE WHEN inner_cell THEN cumulative END) AS den
  FROM x GROUP BY run_id, dev
), f AS (
  SELECT run_id, dev,
         product(CASE WHEN den IS NULL OR den = 0 THEN 1.0 ELSE num::DOUBLE / den::DOUBLE END) OVER
           (PARTITION BY run_id ORDER BY dev DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
  FROM s
)
SELECT x.run_id, x.origin_idx, x.cumulative::DOUBLE AS latest, f.cdf,
       x.cumulative::DOUBLE * f.cdf AS ultimate, x.cumulative::DOUBLE * f.cdf - x.cumulative::DOUBLE AS ibnr
FROM x JOIN f ON x.run_id = f.run_id AND x.dev = f.dev
WHERE x.dev = x.v - x.origin_idx
"""
