"""Run triangles, year-end reserves, claim numbers and the results page against their plain definitions."""

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from runoff.operators import triangles
from runoff.plans import claims, ledger, reserving, runs


def test_run_triangles_match_those_of_their_cohorts(spark, sf_small):
    found = runs.runs_period_triangles(spark, sf_small).cache()
    cohort = runs.select_cohort(spark, sf_small)
    for grain, name in (("quarter", "quarterly"), ("month", "monthly")):
        expected = triangles.payments_triangle(cohort, grain, "run_id", valuation="segment").where("run_id % 8 = 1").drop("valuation_idx")
        own = found.where((F.col("grain") == name) & (F.col("run_id") % 8 == 1)).select(*expected.columns)
        assert_same(own.toPandas(), expected.toPandas())


def test_expected_payments_start_from_the_reserves_of_the_year_end(spark, sf_small):
    reserves = claims.reserve_development_by_origin(spark, sf_small)
    totals = reserves.groupBy("valuation_year", "statutory_class").agg(*[F.sum(c).alias(c) for c in ("latest", "ultimate", "ibnr")])
    assert_same(totals.toPandas(), claims.chain_ladder_as_at_year_ends(spark, sf_small).toPandas(), rel=1e-6)
    found = claims.actual_vs_expected_payments(spark, sf_small).toPandas()
    assert len(found) == reserves.where("valuation_year < 2025").count()
    paid = claims.payments(spark, sf_small).where("year(paid_date) = 2020 and year(loss_date) = 2018")
    paid = {r[0]: r[1] or 0 for r in paid.groupBy("statutory_class").agg(F.sum("gross_paid")).collect()}
    rows = found[(found.valuation_year == 2019) & (found.origin_idx == 2018)]
    assert len(rows) > 3
    # A class that had no claims by the end of 2019 has no row for that year end.
    assert {c: a for c, a in zip(rows.statutory_class, rows.actual)} == {c: paid.get(c, 0) for c in rows.statutory_class}


def test_claims_count_once_per_loss_year(spark, tmp_path):
    rows = [
        ("c1 ", "2020-02-01", "2020-03-01", 10), ("c1", "2020-02-01", "2021-03-01", 20), (" c2", "2020-02-01", "2021-03-01", 30),
        (None, "2020-02-01", "2020-03-01", 5), (" ", "2020-02-01", "2020-04-01", 5), ("c1", "2021-02-01", "2021-03-01", 40), ("C1", "2021-02-01", "2021-03-01", 50),
    ]
    df = spark.createDataFrame([(*r, "Motor", r[1]) for r in rows], "claim_no string, l string, p string, a int, statutory_class string, t string")
    df.select(
        "claim_no", F.to_date("l").alias("loss_date"), F.to_date("p").alias("paid_date"), F.col("a").cast("decimal(18,2)").alias("gross_paid"),
        "statutory_class", F.to_timestamp("t").alias("recorded_at"),
    ).write.parquet(str(tmp_path / "claim_payments.parquet"))
    found = {r.year: r for r in ledger.claim_frequency_severity(spark, str(tmp_path)).collect()}
    assert (found[2020].claims, found[2020].latest, found[2020].average_paid) == (2, 70, 35)
    assert (found[2021].claims, found[2021].ultimate_claims) == (2, 4) and found[2021].ultimate == pytest.approx(90 * 70 / 20)


def test_results_page_shows_every_figure_as_text(spark, sf_small):
    rows = reserving.bootstrap_results_page(spark, sf_small).collect()
    assert {r.section for r in rows} == {"summary", "confidence", "margin"}
    assert len({(r.statutory_class, r.section, r.item) for r in rows}) == len(rows)
    for r in rows:
        assert r.value_text is None if r.value is None else float(r.value_text.replace(",", "")) == pytest.approx(r.value, abs=0.00501)
