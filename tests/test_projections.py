"""Premiums, tails, prediction errors and dependent classes against worked examples."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from runoff.functions.classes import merged_class
from runoff.operators import chain_ladder as cl
from runoff.operators import dependence, ledger, premiums, rolling, triangles

# The run-off triangle of Taylor and Ashe (1983), incremental, in currency units.
TAYLOR_ASHE = [
    [357848, 766940, 610542, 482940, 527326, 574398, 146342, 139950, 227229, 67948],
    [352118, 884021, 933894, 1183289, 445745, 320996, 527804, 266172, 425046],
    [290507, 1001799, 926219, 1016654, 750816, 146923, 495992, 280405],
    [310608, 1108250, 776189, 1562400, 272482, 352053, 206286],
    [443160, 693190, 991983, 769488, 504851, 470639],
    [396132, 937085, 847498, 805037, 705960],
    [440832, 847631, 1131398, 1063269],
    [359480, 1061648, 1443370],
    [376686, 986608],
    [344014],
]


def triangle(spark, segments):
    rows = [(s, 2000 + i, j, float(v), 2000 + i + j) for s, tri in segments.items() for i, row in enumerate(tri) for j, v in enumerate(row)]
    cells = spark.createDataFrame(rows, "segment string, origin_idx int, dev int, incremental double, paid_idx int")
    cells = cells.withColumn("incremental", F.col("incremental").cast("decimal(38,2)"))
    return triangles.calendar_triangle(triangles.with_valuation(cells, "segment", "segment"), "segment").cache()


def test_prediction_errors_match_the_published_ones(spark):
    thin = [[10.0, 5.0], [10.0]]
    tri = triangle(spark, {"whole": TAYLOR_ASHE, "thin": thin, "one": [[5.0, 1.0, 1.0, 1.0]], "refund": [[5.0, 1, 1, 1], [-5.0, 1, 1], [5.0, 1], [5.0]]})
    factors = cl.development_factors(tri, "segment")
    rows = cl.prediction_errors(tri, factors, cl.chain_ladder(tri, factors, "segment"), "segment").orderBy("segment", "origin_idx").collect()
    found = [r for r in rows if r.segment == "whole"]
    published = [0, 75535, 121699, 133549, 261406, 411010, 558317, 875328, 971258, 1363155]
    assert [r.standard_error for r in found] == pytest.approx(published, abs=1)
    assert {round(r.total_error) for r in found} == {2447095}
    assert all(r.standard_error is None and r.total_error is None and r.ibnr is not None for r in rows if r.segment != "whole")


def test_expected_payments_add_up_to_the_reserve(spark):
    tri = triangle(spark, {"whole": TAYLOR_ASHE, "one": [[5.0, 1.0]]})
    factors = cl.development_factors(tri, "segment")
    ladder = cl.chain_ladder(tri, factors, "segment")
    expected = cl.expected_payments(tri, factors, ladder, "segment")
    sums = {r.origin_idx: r.total for r in expected.groupBy("origin_idx").agg(F.sum("incremental").alias("total")).collect()}
    assert sums == pytest.approx({r.origin_idx: r.ibnr for r in ladder.where("segment = 'whole' and ibnr != 0").collect()})
    assert expected.where("segment = 'one'").count() == 0


def test_tail_of_a_known_decay_is_recovered(spark):
    decay = lambda a, b, n: [1 + np.exp(a + b * j) for j in range(n)] + [1.0]
    cases = {"known": decay(-0.3, -0.8, 6), "example": [1.8, 1.4, 1.2, 1.0], "flat": decay(-3.0, -0.001, 6), "short": [1.8, 1.4, 1.0], "growing": decay(-1.0, 0.1, 4)}
    rows = [(s, j, float(f)) for s, own in cases.items() for j, f in enumerate(own)]
    found = {r.segment: r for r in cl.tail_factors(spark.createDataFrame(rows, "segment string, dev int, factor double"), "segment").collect()}
    assert found["known"].tail_factor == pytest.approx(np.prod([1 + np.exp(-0.3 - 0.8 * k) for k in range(6, 106)]))
    assert found["example"].tail_factor == pytest.approx(1.213719, abs=1e-6)
    assert [found[s].tail_factor for s in ("flat", "short", "growing")] == [1, 1, 1] and found["short"].fitted_devs == 2


def test_pooled_factors_serve_segments_valued_at_different_years(spark):
    tri = triangle(spark, {"a": [[100.0, 50.0, 0.0], [200.0, 40.0], [10.0]], "b": [[60.0, 90.0]]}).withColumn("market", F.lit("all"))
    pooled = [r.factor for r in cl.development_factors(tri, "segment", pool="market").orderBy("dev").collect()]
    assert pooled == pytest.approx([(150 + 240 + 150) / (100 + 200 + 60), 1.0, 1.0])


def cover(first, last, amount, name="Motor"):
    day = lambda x: x and datetime.date.fromisoformat(x)
    return name, amount, day(first), day(last)


def test_premium_is_earned_by_days(spark):
    rows = [
        cover("2023-07-01", "2024-06-30", 366.0), cover("2025-12-31", "2026-12-30", 365.0), cover("2020-01-01", "2022-12-31", 1096.0),
        cover("2026-01-01", "2026-01-01", 5.0), cover("2024-02-01", "2024-01-31", 7.0), cover(None, "2024-01-31", 7.0, None), cover("2024-02-29", "2024-02-29", -3.0, None),
    ]
    register = spark.createDataFrame(rows, "statutory_class string, gross_premium double, inception_date date, expiry_date date")
    register = register.withColumn("gross_premium", F.col("gross_premium").cast("decimal(18,2)"))
    years = {(r.statutory_class, r.year): (float(r.written_premium), round(r.earned_premium, 9)) for r in premiums.earned_premium(register, last_year=2025).collect()}
    assert years == {
        ("Motor", 2020): (1096, 366), ("Motor", 2021): (0, 365), ("Motor", 2022): (0, 365), ("Motor", 2023): (366, 184),
        ("Motor", 2024): (0, 182), ("Motor", 2025): (365, 1), (None, 2024): (-3, -3),
    }
    found = {r.statutory_class: r for r in premiums.unearned_premium(register, datetime.date(2025, 12, 31)).collect()}
    motor = found["Motor"]
    assert (float(motor.written), motor.earned, motor.unearned, motor.unusable) == (1827, 1463, 364, 1) and found[None].unusable == 1
    assert premiums.unearned_premium(register.limit(0), datetime.date(2025, 12, 31)).count() == 0


def test_exposure_based_reserves(spark):
    ladder = spark.createDataFrame([("A", 2020, 150.0, 1.0, 0.0), ("A", 2021, 60.0, 1.5, 30.0), ("A", 2022, 5.0, 4.0, 15.0)], "statutory_class string, origin_idx int, latest double, cdf double, ibnr double")
    premium = spark.createDataFrame([("A", 2020, 200.0), ("A", 2021, 150.0)], "statutory_class string, year int, earned_premium double")
    rows = premiums.exposure_reserves(ladder, premium).orderBy("year").collect()
    assert [r.expected_loss_ratio for r in rows] == pytest.approx([0.7] * 3)
    assert [r.ibnr for r in rows[:2]] == pytest.approx([0, 35]) and rows[2].ibnr is None


def test_ledger_counts_every_row_once(spark):
    day = datetime.date(2020, 5, 1)
    rows = [(1, "Motor-Private", day, day, 5, i) for i in range(4)] + [
        (1, "motor  private ", day, day, 5, 0), (1, "Motor Private", None, day, 5, 0), (2, "Workmen’s", day, datetime.date(2019, 1, 1), 5, 1),
        (2, None, day, day, None, 1), (2, None, day, day, None, 2),
    ]
    df = spark.createDataFrame(rows, "claim_no int, statutory_class string, loss_date date, paid_date date, gross_paid int, recorded_at int")
    found = {r[0]: tuple(r)[1:5] for r in ledger.ledger_summary(ledger.clean_ledger(df)).collect()}
    assert found == {"motor private": (3, 2, 3, 1), "workmen's": (1, 0, 0, 1), None: (0, 0, 1, 1)}
    assert spark.range(1).select(merged_class(F.lit(" A--\t-B ’x "))).first()[0] == "a b 'x"


def test_correlation_moves_the_margin_between_independent_and_summed(spark):
    chance = np.random.default_rng(3)
    rows = [(s, r + 1, float(v)) for s in "abcd" for r, v in enumerate(chance.gamma(4, 100, 999))] + [("undefined", r, None) for r in range(1, 1000)]
    totals = spark.createDataFrame(rows, "statutory_class string, replicate int, total_ibnr double")
    found = dependence.portfolio_margins(totals, (0.0, 0.5, 1.0)).orderBy("correlation").collect()
    assert found[2].risk_margin == pytest.approx(found[2].summed_margin)
    assert found[0].risk_margin < found[1].risk_margin < found[2].risk_margin
    assert found[0].risk_margin == pytest.approx(found[2].risk_margin / 2, rel=0.25)
    empty = dependence.portfolio_margins(totals.where("statutory_class = 'undefined'"), (0.0, 1.0)).collect()
    assert [(r.correlation, r.mean_ibnr, r.risk_margin) for r in sorted(empty)] == [(0.0, None, None), (1.0, None, None)]


def test_rolling_statistics_from_daily_summaries(spark):
    chance = np.random.default_rng(4)
    start = datetime.datetime(2023, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [("A", float(round(a, 2)), start + datetime.timedelta(hours=int(h))) for a, h in zip(chance.lognormal(8, 2, 8000), chance.integers(0, 24 * 450, 8000))]
    rows += [("B", 7.0, start), ("B", None, start + datetime.timedelta(days=500))]
    df = spark.createDataFrame(rows, "statutory_class string, gross_paid double, recorded_at timestamp").withColumn("gross_paid", F.col("gross_paid").cast("decimal(18,2)"))
    found = rolling.rolling_statistics(rolling.daily_summaries(df)).collect()
    assert sorted(r.month.isoformat() for r in found if r.statutory_class == "B") == [f"2023-{m:02d}-01" for m in range(1, 13)]
    for r in (r for r in found if r.statutory_class == "A"):
        amounts = np.sort([a for c, a, t in rows if c == "A" and 0 <= 12 * (r.month.year - t.year) + r.month.month - t.month < 12])
        assert (r.payments, float(r.minimum), float(r.maximum)) == (len(amounts), amounts[0], amounts[-1])
        for value, p in ((r.q15, 0.15), (r.median, 0.5), (r.p75, 0.75), (r.q85, 0.85)):
            low, high = np.searchsorted(amounts, value), np.searchsorted(amounts, value, "right")
            assert low < high and low - 0.01 * len(amounts) <= p * len(amounts) <= high + 0.01 * len(amounts)
