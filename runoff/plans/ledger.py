"""Jobs over the ``claim_payments`` table with its keying faults removed.

Repeated postings count once, spellings of a class are merged and payments that can't be
placed in a triangle are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.functions.keys import join_keys
from runoff.operators import bootstrap, dependence, margins, rolling, triangles
from runoff.operators import chain_ladder as cl
from runoff.operators import ledger as cleaning
from runoff.plans import claims
from runoff.plans.model import fit_and_keep
from runoff.session import materialize, work_dir
from runoff.sources.sinks import write_table

BY = ["statutory_class"]
CORRELATIONS = (0.0, 0.25, 0.5, 0.75, 1.0)
REPLICATES = 999


def usable_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payments that have a place in a triangle, by merged class."""
    return cleaning.clean_ledger(claims.payments(spark, tables_dir)).where("reason IS NULL")


def ledger_ladder(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The yearly triangle of ``payments`` and its chain ladder."""
    tri = triangles.payments_triangle(payments, "year", BY)
    return tri, cl.chain_ladder(tri, cl.development_factors(tri, BY), BY)


def cleaned_ledger_reserves(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reserve per merged class, with counts of what was left out.

    Writes the payments that were set aside, each with its ``reason``, to ``set_aside`` below
    ``out_dir`` and those posted again, each with its number of ``repeats``, to ``repeats``.
    """
    out_dir = (out_dir or work_dir(spark, "ledger")).rstrip("/")
    ledger = materialize(cleaning.clean_ledger(claims.payments(spark, tables_dir)))
    write_table(ledger.where("reason IS NOT NULL").drop("last_posted", "repeats"), f"{out_dir}/set_aside")
    write_table(ledger.where("repeats > 0").drop("reason"), f"{out_dir}/repeats")
    _, ladder = ledger_ladder(ledger.where("reason IS NULL"))
    return join_keys(cleaning.ledger_summary(ledger), cl.ladder_totals(ladder, BY), BY, "left")


def portfolio_risk_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole portfolio's 75% risk margin under five strengths of dependence between classes."""
    tri = materialize(triangles.payments_triangle(usable_payments(spark, tables_dir), "year", BY))
    samples = bootstrap.bootstrap_reserves(tri, BY, REPLICATES, 0, model=fit_and_keep(tri, BY))
    return dependence.portfolio_margins(margins.replicate_totals(samples, BY), CORRELATIONS, BY)


def rolling_payment_statistics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payment statistics and outlier fences of twelve rolling months, per class and month.

    Writes the summaries per class and posting day, which answer any other period, to
    ``daily_summaries`` below ``out_dir``.
    """
    path = write_table(rolling.daily_summaries(claims.payments(spark, tables_dir), BY), f"{(out_dir or work_dir(spark, 'rolling')).rstrip('/')}/daily_summaries")
    return rolling.rolling_statistics(spark.read.parquet(path), BY)


def claim_frequency_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid and projected number of claims and average cost per merged class and loss year.

    A claim counts once per loss year, when its first payment is made; white space around
    its number is ignored and payments without a number count in the amounts only.
    """
    payments = materialize(usable_payments(spark, tables_dir).select(*BY, "claim_no", "loss_date", "paid_date", "gross_paid"))
    number = F.regexp_replace("claim_no", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    claim = payments.withColumn("claim", number).where("claim != ''").groupBy(*BY, F.year("loss_date").alias("origin_idx"), "claim")
    first = claim.agg(F.min(F.year("paid_date") - F.year("loss_date")).alias("dev")).groupBy(*BY, "origin_idx", "dev").agg(F.count("claim").alias("claims"))
    tri, amounts = ledger_ladder(payments)
    # Claims lie on the grid of the amounts, so both have the same origins and development periods.
    counted = join_keys(tri.drop("incremental", "cumulative"), first, [*BY, "origin_idx", "dev"], "left")
    running = F.sum(F.coalesce("claims", F.lit(0))).over(triangles.along_origin(BY))
    counts = counted.withColumn("cumulative", F.when(F.col("is_past"), running))
    number_ladder = cl.chain_ladder(counts, cl.development_factors(counts, BY), BY)
    x = join_keys(
        number_ladder.select(*BY, "origin_idx", F.col("latest").cast("long").alias("claims"), F.col("ultimate").alias("ultimate_claims")),
        amounts.select(*BY, "origin_idx", "latest", "ultimate"),
        [*BY, "origin_idx"],
    )
    return x.select(
        *BY,
        F.col("origin_idx").alias("year"),
        *["claims", "ultimate_claims", "latest", "ultimate"],
        F.when(F.col("claims") != 0, F.col("latest") / F.col("claims")).alias("average_paid"),
        F.when(F.col("ultimate_claims") != 0, F.col("ultimate") / F.col("ultimate_claims")).alias("average_ultimate"),
    )


MERGED_CLASS_SQL = r"trim(regexp_replace(replace(lower(statutory_class), '’', ''''), '[\s\p{Z}-]+', ' ', 'g'))"

LEDGER_SQL = f"""
postings AS (
  SELECT * EXCLUDE (recorded_at, statutory_class), statutory_class AS spelling, {MERGED_CLASS_SQL} AS statutory_class, count(*) - 1 AS repeats
  FROM claim_payments GROUP BY ALL
), usable AS (
  SELECT * FROM postings WHERE gross_paid IS NOT NULL AND loss_date <= paid_date
)"""

CLEANED_LEDGER_RESERVES_SQL = f"""
WITH {LEDGER_SQL},
s AS (
  SELECT statutory_class, count(DISTINCT spelling) AS spellings, sum(repeats)::BIGINT AS repeats, count(*) AS n
  FROM postings GROUP BY statutory_class
), u AS (SELECT statutory_class, count(*) AS payments, sum(gross_paid) AS total_paid FROM usable GROUP BY statutory_class),
c AS (
  SELECT statutory_class, sum(latest) AS latest, sum(ultimate) AS ultimate, sum(ibnr) AS ibnr
  FROM ({claims.CHAIN_LADDER_SQL.replace("claim_payments", "usable")}) l GROUP BY statutory_class
)
SELECT s.statutory_class, spellings, coalesce(payments, 0) AS payments, repeats, n - coalesce(payments, 0) AS set_aside,
       coalesce(total_paid, 0)::DECIMAL(38,2) AS total_paid, latest, ultimate, ibnr
FROM s LEFT JOIN u ON s.statutory_class IS NOT DISTINCT FROM u.statutory_class
       LEFT JOIN c ON s.statutory_class IS NOT DISTINCT FROM c.statutory_class
"""
