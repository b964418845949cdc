"""A small upload worked by hand: periods, triangles, chain ladder and insights."""

import pytest
from pyspark.sql import functions as F

from runoff.operators import chain_ladder as cl
from runoff.operators import insights, triangles, valuation
from runoff.sources.payments import read_csv

# Made-up payments of two classes, one with a NULL amount, in day/month/year.
WORKED_CSV = """Claim_No,Loss_Date,Paid_Date,Gross_Paid,Statutory_Class
001,31/03/2020,01/04/2020,"1,000",Motor
001,31/03/2020,15/02/2021,600,Motor
002,15/11/2020,20/06/2022,200,Motor
002,15/11/2020,10/01/2023,100,Motor
003,10/01/2021,09/02/2021,"1,200",Motor
004,31/12/2021,01/01/2022,500,Motor
004,31/12/2021,05/05/2023,400,Motor
005,01/07/2022,01/07/2022,800,Motor
005,01/07/2022,30/09/2023,700,Motor
006,20/02/2023,31/12/2023,"1,500",Motor
007,05/06/2021,05/08/2021,"9,000",Fire
007,05/06/2021,05/03/2023,-500,Fire
008,12/04/2023,12/05/2023,,Fire
"""
BY = ["statutory_class"]


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("upload") / "claims.csv"
    path.write_text(WORKED_CSV)
    df = read_csv(spark, str(path)).withColumn("n", F.col("claim_no"))
    # Keep file order for the per-row checks.
    rows = df.collect()
    order = {(r.claim_no, r.paid_date): i for i, r in enumerate(rows)}
    return df.cache(), order


def _in_order(df, order, col):
    rows = df.collect()
    return [r[col] for r in sorted(rows, key=lambda r: order[(r.claim_no, r.paid_date)])]


def test_ids_keep_leading_zeros(worked):
    df, _ = worked
    assert sorted({r.claim_no for r in df.collect()}) == ["001", "002", "003", "004", "005", "006", "007", "008"]


def test_kpis(worked):
    df, _ = worked
    k = insights.portfolio_kpis(df).first()
    assert float(k.total_gross_paid) == 15500
    assert k.total_claims == 13
    assert k.avg_days_to_pay == pytest.approx(285.3846, abs=1e-4)


def test_summaries_unscaled(worked):
    df, _ = worked
    s = {r.statutory_class: r for r in insights.payment_summary(df, BY, scale=None, digits=None).collect()}
    motor, fire = s["Motor"], s["Fire"]
    assert (motor["mean"], motor.median, float(motor.minimum), float(motor.maximum), motor.p75) == (700, 650, 100, 1500, 950)
    assert (fire["mean"], fire.median, float(fire.minimum), float(fire.maximum), fire.p75) == (4250, 4250, -500, 9000, 6625)


@pytest.mark.parametrize(
    "grain,expected",
    [
        ("year", [0, 1, 2, 3, 0, 1, 2, 0, 1, 0, 0, 2, 0]),
        ("quarter", [0, 3, 6, 8, 0, 0, 5, 0, 4, 3, 0, 7, 0]),
        ("month", [1, 11, 19, 26, 1, 1, 17, 0, 14, 10, 2, 21, 1]),
    ],
)
def test_development_periods(worked, grain, expected):
    df, order = worked
    assert _in_order(triangles.with_periods(df, grain), order, "dev") == expected


def test_monthly_extract(worked):
    df, order = worked
    ext = valuation.valuation_monthly(df.select("*")).collect()
    # The extract drops the keys; rebuild file order from the same projection.
    keyed = df.select("claim_no", "paid_date", *[c for c in ("loss_date", "gross_paid")])
    assert len(ext) == 13
    full = valuation.valuation_monthly(keyed).select("acc_months", "dev_period")
    both = keyed.withColumn("_i", F.monotonically_increasing_id())
    assert full.count() == both.count()
    rows = sorted(
        zip(keyed.collect(), full.collect()), key=lambda p: order[(p[0].claim_no, p[0].paid_date)]
    )
    assert [r[1].dev_period for r in rows] == [1, 11, 20, 26, 1, 1, 17, 1, 15, 11, 3, 21, 1]
    assert [r[1].acc_months for r in rows] == [3, 3, 11, 11, 13, 24, 24, 31, 31, 38, 18, 18, 40]


def test_quarterly_labels(worked):
    df, _ = worked
    labels = {r.acc_quarters for r in valuation.valuation_quarterly(df).collect()}
    assert "Q1-2020" in labels and "Q4-2020" in labels


@pytest.fixture(scope="module")
def motor_model(worked):
    df, _ = worked
    tri = triangles.payments_triangle(df, "year", BY).cache()
    return tri, cl.fit(tri, BY)


def test_cumulative_triangles(motor_model):
    tri, _ = motor_model
    past = tri.where("is_past").orderBy("statutory_class", "origin_idx", "dev").collect()
    motor = {}
    fire = {}
    for r in past:
        (motor if r.statutory_class == "Motor" else fire).setdefault(r.origin_idx, []).append(float(r.cumulative))
    assert motor == {2020: [1000, 1600, 1800, 1900], 2021: [1200, 1700, 2100], 2022: [800, 1500], 2023: [1500]}
    assert fire == {2021: [9000, 9000, 8500], 2022: [0, 0], 2023: [0]}
    future = tri.where("not is_past").where(F.col("cumulative").isNotNull() | F.col("incremental").isNotNull())
    assert future.count() == 0


def test_observed_grid(worked):
    df, _ = worked
    cells = triangles.triangle_cells(df, "year", BY)
    obs = triangles.observed_triangle(cells, BY).where("statutory_class = 'Fire'").orderBy("origin_idx", "dev").collect()
    got = [(r.origin_idx, r.dev, None if r.cumulative is None else float(r.cumulative)) for r in obs]
    assert got == [(2021, 0, 9000), (2021, 2, 8500), (2023, 0, 0), (2023, 2, None)]


def test_chain_ladder(motor_model):
    _, model = motor_model
    f = [r.factor for r in model["factors"].where("statutory_class = 'Motor'").orderBy("dev").collect()]
    assert f[:3] == pytest.approx([1.6, 1.181818, 1.055556], abs=1e-6)
    assert f[3] == 1.0
    ibnr = [r.ibnr for r in model["ladder"].where("statutory_class = 'Motor'").orderBy("origin_idx").collect()]
    assert ibnr == pytest.approx([0, 116.67, 371.21, 1493.94], abs=0.01)
    assert sum(ibnr) == pytest.approx(1981.82, abs=0.01)


def test_residuals_and_scale(motor_model):
    _, model = motor_model
    res = model["residuals"].where("statutory_class = 'Motor'").orderBy("origin_idx", "dev").collect()
    assert [round(r.residual, 4) for r in res] == pytest.approx(
        [1.5582, 1.2070, -4.6225, 0, 2.6833, -6.4441, 4.2796, -4.4907, 5.7975, 0], abs=1e-4
    )
    d = model["dispersion"].where("statutory_class = 'Motor'").first()
    assert (d.n_obs, d.dof) == (10, 3)
    assert d.phi == pytest.approx(48.690717, abs=1e-6)


def test_report_text_rounds_half_even(spark):
    # Made-up payments chosen to land on rounding ties.
    rows = [
        ("A", "2020-01-01", "2020-01-02", "1234567.50"),
        ("B", "2020-01-01", "2020-01-02", "250000.00"),
        ("B", "2020-01-01", "2020-01-03", None),
        ("B", "2020-01-01", "2020-01-01", None),
        ("B", "2020-01-01", "2020-01-02", None),
        (None, None, "2020-01-02", "-1500.50"),
    ]
    df = spark.createDataFrame(rows, "statutory_class string, l string, p string, a string").select(
        "statutory_class",
        F.to_date("l").alias("loss_date"),
        F.to_date("p").alias("paid_date"),
        F.col("a").cast("decimal(18,2)").alias("gross_paid"),
    )
    got = {r.statutory_class: r for r in insights.insights_report_text(df, BY).collect()}
    assert (got["A"].claims_text, got["A"].paid_text, got["A"].paid_millions_text) == ("1", "1,234,568", "1.2 M")
    assert (got["B"].claims_text, got["B"].paid_millions_text, got["B"].avg_days_text) == ("4", "0.2 M", "1.0")
    assert (got[None].paid_text, got[None].avg_days_text) == ("-1,500", None)
