"""Exact quantiles in bounded passes, and the keyed random draws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from runoff.functions import draws
from runoff.functions.quantiles import exact_percentiles, order_statistics


def _type7(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


def test_exact_percentiles_match_type7(spark):
    rng = np.random.default_rng(3)
    ties = [5.0] * 900 + list(rng.normal(0, 10, 1100))
    groups = {"a": list(rng.integers(-50, 50, 2000)), "b": [7.0], None: list(rng.normal(0, 1, 300)), "c": [1, 1, 1, 2], "t": ties}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = exact_percentiles(df, "g", "v", {"q15": 0.15, "med": 0.5, "q85": 0.85}, accuracy=200).collect()
    got = {r.g: r for r in out}
    for k, vs in groups.items():
        assert got[k].n == len(vs)
        assert got[k].q15 == pytest.approx(_type7(vs, 0.15))
        assert got[k].med == pytest.approx(_type7(vs, 0.5))
        assert got[k].q85 == pytest.approx(_type7(vs, 0.85))


def test_exact_percentiles_of_a_large_group(spark):
    df = spark.range(300_000).select(F.lit("x").alias("g"), F.pmod(F.xxhash64("id"), F.lit(1_000_003)).alias("v"))
    row = exact_percentiles(df, "g", "v", {"med": 0.5, "p75": 0.75}).first()
    values = [r.v for r in df.collect()]
    assert (row.med, row.p75) == (_type7(values, 0.5), _type7(values, 0.75))


@pytest.mark.parametrize("edges", [[10.0, 20.0], [80.0, 90.0]])
def test_a_missed_bracket_is_an_error(spark, edges):
    values = spark.range(101).select(F.lit("x").alias("g"), F.col("id").cast("double").alias("_v"))
    stats = spark.createDataFrame([("x", 101, edges)], "g string, n long, _edges array<double>")
    with pytest.raises(Exception, match="missed its order statistic"):
        order_statistics(values, stats, ["g"], {"med": 0.5}).collect()


def test_uniforms_are_keyed_and_uniform():
    keys = np.arange(200_000, dtype=np.int64) * 7919
    u = draws.uniforms(keys, 3)
    assert np.array_equal(u, draws.uniforms(keys, 3))
    assert 0 < u.min() and u.max() < 1
    assert abs(u.mean() - 0.5) < 0.005
    assert abs(np.corrcoef(u, draws.uniforms(keys, 4))[0, 1]) < 0.01


@pytest.mark.parametrize("mean,phi", [(5.0, 3.0), (2_000_000.0, 150_000.0), (40.0, 0.5), (0.3, 2.0), (50_000.0, 1.0)])
def test_odp_moments(mean, phi):
    n = 100_000
    keys = np.arange(n, dtype=np.int64) * 104729 + 11
    x = draws.odp(keys, np.full(n, mean), np.full(n, phi))
    assert abs(x.mean() - mean) < 5 * np.sqrt(phi * mean / n)
    assert x.var() == pytest.approx(phi * mean, rel=0.05)


def test_odp_without_noise():
    keys = np.arange(4, dtype=np.int64)
    out = draws.odp(keys, np.array([0.0, 5.0, 7.0, np.nan]), np.array([2.0, 0.0, np.nan, 2.0]))
    assert out[0] == 0 and out[1] == 5 and out[2] == 7 and np.isnan(out[3])


def test_udf_is_partition_independent(spark):
    df = spark.range(0, 2000).select(
        F.xxhash64("id").alias("k"), (F.col("id") % 50 * 100.0).alias("m"), F.lit(4.0).alias("phi")
    )
    a = sorted(r for r in df.select("k", draws.odp_draw("k", "m", "phi").alias("x")).collect())
    b = sorted(r for r in df.repartition(7).select("k", draws.odp_draw("k", "m", "phi").alias("x")).collect())
    assert a == b


def test_draws_go_on_until_accepted(monkeypatch):
    keys, normals, uniforms = np.arange(50), draws._normals, draws.uniforms
    monkeypatch.setattr(draws, "_normals", lambda k, s: normals(k, s) if s > 60 else np.full(len(k), -1e6))
    assert len(set(draws.gamma(keys, np.full(50, 5.0)))) == 50
    monkeypatch.setattr(draws, "uniforms", lambda k, s: uniforms(k, s) if s > 60 else np.full(len(k), 0.999))
    assert len(set(draws.poisson(keys, np.full(50, 1e6)))) > 40
    assert np.isnan(draws.gamma(keys, np.full(50, np.nan))).all() and np.isnan(draws.poisson(keys, np.full(50, np.nan))).all()
