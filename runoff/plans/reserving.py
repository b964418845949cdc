"""Bootstrap reserving jobs over the ``claim_payments`` table.

The simulation jobs bootstrap the yearly triangle of every class (999 replicates,
seed 0, over-dispersed Poisson noise) and summarise the samples.  The small model
tables (triangle, residuals) are written to the checkpoint folder once per job, so
the fan-out over replicates never rescans the payments.

:func:`reserve_risk_margin_report` is the main reserving job: cohort from 2017,
outliers removed, yearly triangle valued per class, bootstrap and both 75% risk
margins, written as dated reports.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.operators import bootstrap as boot
from runoff.operators import cohorts, diagnostics, insights, margins, triangles
from runoff.plans.claims import BY, claims_model, payments
from runoff.plans.model import fit_and_keep
from runoff.session import materialize, work_dir
from runoff.sources.sinks import write_risk_margin, write_table

REPLICATES = 999
SEED = 0


def _samples(spark: SparkSession, tables_dir: str, process: str = "od_pois") -> DataFrame:
    tri, model = claims_model(spark, tables_dir)
    return boot.bootstrap_reserves(tri, BY, REPLICATES, SEED, process=process, model=model)


def _residuals_and_segments(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    _, model = claims_model(spark, tables_dir)
    return model["residuals"], boot.bootstrap_segments(model["residuals"], model["dispersion"], BY, REPLICATES, SEED)


def _projected(spark: SparkSession, tables_dir: str) -> boot.Simulation:
    return boot.project_replicates(boot.resampled_triangles(*_residuals_and_segments(spark, tables_dir), BY))


def bootstrap_reserves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulated IBNR per class, replicate and loss year."""
    return _samples(spark, tables_dir)


def resample_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo incremental triangles per class and replicate."""
    pseudo = boot.resample_triangles(*_residuals_and_segments(spark, tables_dir), BY)
    return pseudo.select(*BY, "replicate", "origin_idx", "dev", "fitted", "pseudo_incremental")


def project_replicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refitted pseudo triangles: projected future means per class, replicate and origin."""
    projected = _projected(spark, tables_dir).rows(["pseudo_latest", "mean_ibnr", "positive", "negative"])
    return projected.select(*BY, "replicate", "origin_idx", "latest", "pseudo_latest", "mean_ibnr", "positive", "negative")


def add_process_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected means with their over-dispersed Poisson draws."""
    return boot.add_process_noise(_projected(spark, tables_dir)).rows(["mean_ibnr", "ibnr"], also=["phi"]).select(*BY, "replicate", "origin_idx", "mean_ibnr", "phi", "ibnr")


def _materialized_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(_samples(spark, tables_dir))


def reserve_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest, mean ultimate, mean IBNR, SD and 75th and 95th percentiles per class."""
    return margins.reserve_summary(_samples(spark, tables_dir), BY)


def origin_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """75th percentile of simulated IBNR per class and loss year."""
    return margins.origin_quantiles(_samples(spark, tables_dir), BY)


def risk_margin_diversified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """75th percentile of total IBNR minus its mean, per class."""
    return margins.risk_margin_diversified(margins.reserve_summary(_samples(spark, tables_dir), BY), BY)


def risk_margin_summed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of per-origin 75th percentiles minus the mean total IBNR, per class."""
    samples = _materialized_samples(spark, tables_dir)
    return margins.risk_margin_summed(margins.reserve_summary(samples, BY), margins.origin_quantiles(samples, BY), BY)


def flat_risk_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean IBNR with a flat 25% load, per class."""
    return margins.flat_risk_margin(margins.reserve_summary(_samples(spark, tables_dir), BY), BY)


def ultimate_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of simulated ultimates per class and loss year."""
    return diagnostics.ultimate_spread(_samples(spark, tables_dir), BY)


def reserve_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of total simulated IBNR per class."""
    return diagnostics.reserve_histogram(_samples(spark, tables_dir), BY)


def reserve_ecdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empirical distribution of total simulated IBNR per class."""
    return diagnostics.reserve_ecdf(_samples(spark, tables_dir), BY)


def latest_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest actual increment per loss year against its resampled values."""
    pseudo = boot.resample_triangles(*_residuals_and_segments(spark, tables_dir), BY)
    return diagnostics.latest_backtest(pseudo, BY)


def margin_job(
    cohort: DataFrame,
    by: list[str],
    replicates: int | F.Column = REPLICATES,
    seed: int | F.Column = SEED,
) -> dict[str, DataFrame]:
    """Yearly triangle valued per segment, bootstrap and its summaries.

    ``cohort`` holds the payments to reserve (already selected and trimmed).  The
    triangle is valued at each segment's latest paid year among payments with
    ``dev >= 0``.  The samples are written once and every summary reads them.
    """
    tri = materialize(triangles.payments_triangle(cohort, "year", by, valuation="segment"))
    model = fit_and_keep(tri, by)
    samples = materialize(boot.bootstrap_reserves(tri, by, replicates, seed, model=model))
    summary = margins.reserve_summary(samples, by)
    quantiles = margins.origin_quantiles(samples, by)
    return {
        "triangle": tri,
        "samples": samples,
        "summary": summary,
        "origin_quantiles": quantiles,
        "margins": margins.risk_margins(summary, quantiles, by),
    }


def risk_margin_report(
    cohort: DataFrame,
    by: list[str],
    out_dir: str,
    run_date: _dt.date,
) -> DataFrame:
    """Trim outliers per segment, bootstrap, write the dated margin, summary and quantile reports."""
    trimmed = cohorts.trim_cohort(cohort, by)
    job = margin_job(trimmed, by)
    write_risk_margin(job["margins"], out_dir, run_date, by)
    write_table(job["summary"], f"{out_dir.rstrip('/')}/reserve_summary_{run_date.isoformat()}")
    write_table(job["origin_quantiles"], f"{out_dir.rstrip('/')}/origin_quantiles_{run_date.isoformat()}")
    return job["margins"]


def reserve_risk_margin_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_date: _dt.date | None = None
) -> DataFrame:
    """Main reserving job for every class: loss years from 2017, outliers removed, both margins."""
    cohort = cohorts.select_from(payments(spark, tables_dir), 2017)
    return risk_margin_report(
        cohort, BY, out_dir or work_dir(spark, "risk-margin-report"), run_date or _dt.date.today()
    )


def bootstrap_results_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main reserving job's results per class as numbers and as text with two decimals.

    Sections are the ``summary``, the 75th percentile of each loss year (``confidence``) and
    both risk margins (``margin``).
    """
    cohort = cohorts.trim_cohort(cohorts.select_from(payments(spark, tables_dir), 2017), BY)
    job = margin_job(cohort, BY)
    named = {
        "Latest": "latest",
        "Mean Ultimate": "mean_ultimate",
        "Mean IBNR": "mean_ibnr",
        "SD IBNR": "sd_ibnr",
        "Total IBNR 75%": "ibnr_75",
        "Total IBNR 95%": "ibnr_95",
    }
    items = F.inline(F.array(*[F.struct(F.lit(name).alias("item"), F.col(c).alias("value")) for name, c in named.items()]))
    sections = {
        "summary": job["summary"].select(*BY, items),
        "confidence": job["origin_quantiles"].select(*BY, F.col("origin_idx").cast("string").alias("item"), F.col("ibnr_75").alias("value")),
        "margin": job["margins"].select(*BY, F.col("description").alias("item"), "value"),
    }
    page = reduce(DataFrame.unionByName, [rows.select(*BY, F.lit(name).alias("section"), "item", "value") for name, rows in sections.items()])
    return insights.format_report(page.withColumn("value_text", F.col("value")), {"value_text": 2})
