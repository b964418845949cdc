"""Margins and the panels of the bootstrap plot against NumPy on made-up samples."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from runoff.operators import bootstrap, diagnostics, margins, triangles
from runoff.sources.sinks import write_risk_margin

CHANCE = np.random.default_rng(5)
IBNR = {origin: CHANCE.gamma(3, 50, 200).round(3) for origin in (2020, 2021)}
LATEST = {2020: 900.0, 2021: 400.0}
TOTALS = IBNR[2020] + IBNR[2021]


@pytest.fixture(scope="module")
def samples(spark):
    rows = [("A", r + 1, origin, LATEST[origin], float(v)) for origin, own in IBNR.items() for r, v in enumerate(own)]
    rows += [("undefined", r, 2021, 5.0, None) for r in range(1, 201)]
    return spark.createDataFrame(rows, "statutory_class string, replicate int, origin_idx int, latest double, ibnr double").cache()


def test_flat_margin_loads_the_mean(samples):
    found = {r.metric: r.value for r in margins.flat_risk_margin(margins.reserve_summary(samples)).where("statutory_class = 'A'").collect()}
    mean = TOTALS.mean()
    assert found == pytest.approx({"Mean IBNR": mean, "Total IBNR (75%)": 1.25 * mean, "Risk Margin": 0.25 * mean}, abs=0.0051)


def test_written_margins_read_back(spark, samples, tmp_path):
    report = margins.risk_margins(margins.reserve_summary(samples), margins.origin_quantiles(samples))
    path = write_risk_margin(report, str(tmp_path), "2026-01-31")
    assert path.endswith("risk_margin_2026-01-31")
    found = {(r.statutory_class, r.description): r.value for r in spark.read.csv(path, header=True, nullValue="NA").collect()}
    diversified = np.percentile(TOTALS, 75) - TOTALS.mean()
    summed = sum(np.percentile(x, 75) for x in IBNR.values()) - TOTALS.mean()
    assert float(found["A", margins.DIVERSIFIED]) == pytest.approx(diversified) and float(found["A", margins.SUMMED]) == pytest.approx(summed)
    assert found["undefined", margins.SUMMED] is None


def test_histogram_and_distribution_of_totals(samples):
    rows = diagnostics.reserve_histogram(samples).orderBy("bin").collect()
    counts, edges = np.histogram(TOTALS, bins=int(np.ceil(np.log2(200) + 1)))
    assert [r.replicates for r in rows] == counts.tolist() and sum(r.share for r in rows) == pytest.approx(1)
    assert [r.lower for r in rows] == pytest.approx(edges[:-1]) and [r.upper for r in rows] == pytest.approx(edges[1:])
    found = {r.replicate: r.ecdf for r in diagnostics.reserve_ecdf(samples).collect()}
    assert found == pytest.approx({i + 1: (TOTALS <= t).mean() for i, t in enumerate(TOTALS)})


def test_spread_of_ultimates(samples):
    for r in diagnostics.ultimate_spread(samples).where("statutory_class = 'A'").collect():
        own = LATEST[r.origin_idx] + IBNR[r.origin_idx]
        assert (r.min_ultimate, r.q25, r.median, r.q75, r.max_ultimate) == pytest.approx(np.percentile(own, [0, 25, 50, 75, 100]))
        assert r.mean_ultimate == pytest.approx(own.mean())


def test_latest_payments_among_resampled_ones(spark):
    values = CHANCE.normal(100, 20, 99).round(2)
    rows = [("A", r + 1, 2020, dev, 110.0, float(v), 2021) for r, v in enumerate(values) for dev in (0, 1)]
    pseudo = spark.createDataFrame(rows, "statutory_class string, replicate int, origin_idx int, dev int, incremental double, pseudo_incremental double, valuation_idx int")
    (r,) = diagnostics.latest_backtest(pseudo).collect()
    assert (r.dev, r.actual) == (1, 110) and r.actual_rank == pytest.approx((values <= 110).mean())
    assert (r.min_resampled, r.median, r.max_resampled, r.mean_resampled) == pytest.approx((values.min(), np.median(values), values.max(), values.mean()))


def test_packed_samples_have_the_same_margins_in_blocks(spark, monkeypatch):
    rows = [(s, 2010 + i, j, float(v), 2010 + i + j) for s, k in (("a", 1), (None, 3)) for i, r in enumerate([[100, 60, 30, 9], [120, 50, 40], [90, 70], [110]]) for j, v in enumerate(x * k + i for x in r)]
    cells = spark.createDataFrame([*rows, ("one cell", 2010, 0, 5.0, 2010)], "segment string, origin_idx int, dev int, incremental double, paid_idx int")
    cells = cells.withColumn("incremental", F.col("incremental").cast("decimal(38,2)"))
    tri = triangles.calendar_triangle(triangles.with_valuation(cells, "segment", "segment"), "segment").cache()
    found = []
    for packed, block in (((), 500_000), (("totals", "ibnr"), 500_000), (("totals", "ibnr"), 70)):
        monkeypatch.setattr(bootstrap, "PSEUDO_CELLS_PER_BLOCK", block)
        samples = bootstrap.bootstrap_reserves(tri, "segment", 50, 3, packed=packed)
        assert packed == () or samples.count() == (3 if block > 70 else 2 * 8 + 1)
        summary, quantiles = margins.reserve_summary(samples, "segment"), margins.origin_quantiles(samples, "segment")
        found.append([x for df in (summary.orderBy("segment"), quantiles.orderBy("segment", "origin_idx")) for r in df.collect() for x in r[1:]])
    assert found[1] == pytest.approx(found[0]) and found[2] == pytest.approx(found[0])
