"""Jobs over the ``premium_register`` table, alone and beside the claims."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runoff.functions.classes import merged_class
from runoff.functions.keys import join_keys
from runoff.operators import premiums
from runoff.plans import claims, ledger
from runoff.sources.tables import PREMIUM_REGISTER, read_table

BY = ["statutory_class"]
CUT_OFF = _dt.date(2025, 12, 31)


def register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The premium register table."""
    return read_table(spark, tables_dir, PREMIUM_REGISTER)


def gross_earned_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written and earned premium per class and calendar year up to the cut-off year."""
    return premiums.earned_premium(register(spark, tables_dir), BY, CUT_OFF.year)


def unearned_premium_reserve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written premium per class, split into its earned and unearned parts at the cut-off date."""
    return premiums.unearned_premium(register(spark, tables_dir), CUT_OFF, BY)


def loss_ratio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected claims of each class and loss year against the premium earned in it.

    Years with only claims or only premium keep their row, with NULL on the other side.
    """
    losses = claims.chain_ladder(spark, tables_dir).select(*BY, F.col("origin_idx").alias("year"), F.col("latest").alias("paid"), "ultimate")
    earned = gross_earned_premium(spark, tables_dir).drop("written_premium")
    ratio = F.when(F.col("earned_premium") >= 0.01, F.col("ultimate") / F.col("earned_premium"))
    return join_keys(earned, losses, [*BY, "year"], "full").withColumn("loss_ratio", ratio)


def exposure_based_reserves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reserves per class and loss year from earned premium and the cleaned ledger's claims together."""
    _, ladder = ledger.ledger_ladder(ledger.usable_payments(spark, tables_dir))
    merged = register(spark, tables_dir).withColumn("statutory_class", merged_class("statutory_class"))
    return premiums.exposure_reserves(ladder, premiums.earned_premium(merged, BY, CUT_OFF.year), BY)


_USABLE_SQL = "coalesce(gross_premium IS NOT NULL AND inception_date <= expiry_date, false)"

GROSS_EARNED_PREMIUM_SQL = f"""
WITH e AS (
  SELECT *, unnest(range(year(inception_date), least(year(expiry_date), 2025) + 1)) AS y
  FROM premium_register WHERE {_USABLE_SQL}
)
SELECT statutory_class, y::INTEGER AS year,
       sum(CASE WHEN year(inception_date) = y THEN gross_premium ELSE 0 END)::DECIMAL(38,2) AS written_premium,
       sum(gross_premium::DOUBLE
           * (least(expiry_date, make_date(y, 12, 31)) - greatest(inception_date, make_date(y, 1, 1)) + 1)
           / (expiry_date - inception_date + 1)) AS earned_premium
FROM e GROUP BY statutory_class, y
"""

UNEARNED_PREMIUM_RESERVE_SQL = f"""
WITH e AS (
  SELECT statutory_class, {_USABLE_SQL} AS usable, {_USABLE_SQL} AND inception_date <= DATE '2025-12-31' AS counts, gross_premium,
         gross_premium::DOUBLE * greatest(expiry_date - greatest(inception_date, DATE '2026-01-01') + 1, 0)
           / (expiry_date - inception_date + 1) AS later
  FROM premium_register
), s AS (
  SELECT statutory_class, coalesce(sum(gross_premium) FILTER (counts), 0)::DECIMAL(38,2) AS written,
         coalesce(sum(later) FILTER (counts), 0) AS unearned, count(*) FILTER (NOT usable) AS unusable
  FROM e GROUP BY statutory_class
)
SELECT statutory_class, written, written::DOUBLE - unearned AS earned, unearned, unusable FROM s
"""

LOSS_RATIO_REPORT_SQL = f"""
WITH p AS ({GROSS_EARNED_PREMIUM_SQL}), c AS ({claims.CHAIN_LADDER_SQL})
SELECT coalesce(p.statutory_class, c.statutory_class) AS statutory_class, coalesce(p.year, c.origin_idx) AS year,
       p.earned_premium, c.latest AS paid, c.ultimate,
       CASE WHEN p.earned_premium >= 0.01 THEN c.ultimate / p.earned_premium END AS loss_ratio
FROM p FULL JOIN c ON coalesce(p.statutory_class, '<none>') = coalesce(c.statutory_class, '<none>') AND p.year = c.origin_idx
"""

EXPOSURE_BASED_RESERVES_SQL = f"""
WITH {ledger.LEDGER_SQL},
merged_register AS (SELECT * REPLACE ({ledger.MERGED_CLASS_SQL} AS statutory_class) FROM premium_register),
p AS ({GROSS_EARNED_PREMIUM_SQL.replace("premium_register", "merged_register")}),
c AS ({claims.CHAIN_LADDER_SQL.replace("claim_payments", "usable")}),
x AS (
  SELECT c.*, p.earned_premium, coalesce(p.earned_premium >= 0.01 AND c.cdf > 0, false) AS counts
  FROM c LEFT JOIN p ON c.statutory_class IS NOT DISTINCT FROM p.statutory_class AND c.origin_idx = p.year
), r AS (
  SELECT statutory_class, sum(latest) FILTER (counts) / sum(earned_premium / cdf) FILTER (counts) AS ratio
  FROM x GROUP BY statutory_class
)
SELECT x.statutory_class, x.origin_idx AS year, x.earned_premium, x.latest, r.ratio AS expected_loss_ratio,
       CASE WHEN x.counts THEN x.earned_premium * r.ratio * (1 - 1 / x.cdf) END AS ibnr, x.ibnr AS ibnr_chain_ladder
FROM x JOIN r ON x.statutory_class IS NOT DISTINCT FROM r.statutory_class
"""
