"""Next year's payments within simulated ranges, against a plain NumPy bootstrap."""

import numpy as np
import pytest

from runoff.plans.segments import next_year_range_backtest

REPLICATES = 4000


def made_up_triangle(seed, origins=7, pattern=(100, 80, 40, 20, 10, 5, 2), noise=0.25):
    chance = np.random.default_rng(seed)
    return [[round(float(1000 * p * chance.gamma(1 / noise**2, noise**2)), 2) for p in pattern[: origins - i]] for i in range(origins)]


def factors(cumulative):
    n = len(cumulative)
    return [sum(c[j + 1] for c in cumulative[: n - 1 - j]) / sum(c[j] for c in cumulative[: n - 1 - j]) for j in range(n - 1)] + [1.0]


def next_year(cumulative):
    """Expected payments of every origin in the year after the valuation."""
    return np.array([c[-1] * (f - 1) for c, f in zip(cumulative, reversed(factors(cumulative)))])


def simulated_totals(rows):
    """Residual bootstrap of one triangle, with over-dispersed Poisson noise, for the next year only."""
    chance = np.random.default_rng(1)
    cumulative = [np.cumsum(r) for r in rows]
    to_ultimate = np.cumprod(factors(cumulative)[::-1])[::-1]
    fitted = [np.diff(c[-1] * to_ultimate[len(c) - 1] / to_ultimate[: len(c)], prepend=0) for c in cumulative]
    residuals = np.concatenate([(np.array(r) - m) / np.sqrt(m) for r, m in zip(rows, fitted)])
    n = len(residuals)
    dof = n - 2 * len(rows) + 1
    phi = (residuals**2).sum() / dof
    pool = residuals * np.sqrt(n / dof)
    totals = []
    for _ in range(REPLICATES):
        means = next_year([np.cumsum(m + chance.choice(pool, len(m)) * np.sqrt(m)) for m in fitted])
        sizes = np.abs(means[1:])
        totals.append((np.sign(means[1:]) * chance.poisson(chance.gamma(np.maximum(sizes, 1e-9) / (phi - 1), phi - 1))).sum())
    return np.array(totals)


@pytest.fixture(scope="module")
def backtest(spark, tmp_path_factory):
    triangles = {f"made up {seed}": made_up_triangle(seed) for seed in range(4)}
    rows = [(s, 2010 + i, j, v) for s, tri in triangles.items() for i, r in enumerate(tri) for j, v in enumerate(r)]
    # A year ten times dearer than its past, the same triangle with nothing paid that year, and segments too small to test.
    base = triangles["made up 0"]
    rows += [("dear year", 2010 + i, j, v * (10 if i + j == 6 else 1)) for i, r in enumerate(base) for j, v in enumerate(r)]
    rows += [("no payments", 2010 + i, j, v) for i, r in enumerate(base) for j, v in enumerate(r) if i + j < 6] + [("no payments", 2016, 0, None)]
    rows += [("one cell", 2016, 0, 5.0), ("two origins", 2015, 0, 5.0), ("two origins", 2015, 1, 1.0), ("two origins", 2016, 0, 4.0)]
    rows += [(None, 2014, 0, 100.0), (None, 2015, 0, 200.0), (None, 2014, 1, 50.0), (None, 2015, 1, 80.0), (None, 2016, 0, 1.0)]
    tables, out = (str(tmp_path_factory.mktemp(name)) for name in ("tables", "out"))
    cells = spark.createDataFrame(rows, "segment string, origin_year int, dev int, incremental double")
    cells.selectExpr("segment", "origin_year", "dev", "CAST(incremental AS DECIMAL(18,2)) AS incremental").write.parquet(f"{tables}/loss_triangles.parquet")
    found = {r.segment: r for r in next_year_range_backtest(spark, tables, out).collect()}
    return triangles, found, spark.read.parquet(f"{out}/range_coverage").orderBy("level").collect()


def test_levels_match_a_plain_bootstrap(backtest):
    triangles, found, _ = backtest
    for name, tri in triangles.items():
        older = [r[:-1] for r in tri[:-1]]
        actual = sum(r[-1] for r in tri[1:-1])
        r = found[name]
        assert r.year == 2016 and float(r.actual) == pytest.approx(actual, abs=0.005)
        assert r.expected == pytest.approx(next_year([np.cumsum(x) for x in older]).sum())
        assert r.level == pytest.approx((simulated_totals(older) < actual).mean(), abs=0.06)


def test_payments_of_the_tested_year_never_change_what_was_expected(backtest):
    _, found, _ = backtest
    assert found["dear year"].expected == pytest.approx(found["made up 0"].expected) and found["dear year"].level == 1
    assert found["no payments"].expected == pytest.approx(found["made up 0"].expected)
    assert found["no payments"].actual == 0 and found["no payments"].level == 0


def test_segments_without_a_range(backtest):
    _, found, _ = backtest
    for name in ("one cell", "two origins"):
        assert (found[name].actual, found[name].expected, found[name].level) == (0, 0, None)
    # A missing segment is one of its own: one tested cell, too few cells to simulate.
    assert (float(found[None].actual), found[None].expected, found[None].level) == (80, 100, None)


def test_written_coverage_counts_segments_with_a_level(backtest):
    _, found, coverage = backtest
    levels = [r.level for r in found.values() if r.level is not None]
    assert [(r.level, r.segments) for r in coverage] == [(0.5, 6), (0.75, 6), (0.95, 6)]
    assert [r.share for r in coverage] == pytest.approx([np.mean([x <= p for x in levels]) for p in (0.5, 0.75, 0.95)])
