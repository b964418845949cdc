"""The published Taylor and Ashe (1983) triangle, and degenerate segments."""

import pytest
from pyspark.sql import functions as F

from runoff.operators import bootstrap as boot
from runoff.operators import chain_ladder as cl
from runoff.operators import margins, triangles
from runoff.plans.segments import segment_cells

# Incremental paid amounts of Taylor and Ashe (1983), one origin per line.
TAYLOR_ASHE = """357848 766940 610542 482940 527326 574398 146342 139950 227229 67948
352118 884021 933894 1183289 445745 320996 527804 266172 425046
290507 1001799 926219 1016654 750816 146923 495992 280405
310608 1108250 776189 1562400 272482 352053 206286
443160 693190 991983 769488 504851 470639
396132 937085 847498 805037 705960
440832 847631 1131398 1063269
359480 1061648 1443370
376686 986608
344014"""

BY = ["segment"]


def _cells(spark, segments):
    rows = []
    for name, text, first in segments:
        for i, line in enumerate(text.strip().split(";") if ";" in text else text.strip().splitlines()):
            for j, v in enumerate(line.split(",") if "," in line else line.split()):
                rows.append((name, first + i, j, v.strip()))
    df = spark.createDataFrame(rows, "segment string, origin_year int, dev int, incremental string")
    return df.withColumn("incremental", F.col("incremental").cast("decimal(18,2)"))


@pytest.fixture(scope="module")
def taylor_ashe(spark):
    tri = triangles.calendar_triangle(segment_cells(_cells(spark, [("TA", TAYLOR_ASHE, 1)])), BY).cache()
    return tri, cl.fit(tri, BY)


def test_taylor_ashe_chain_ladder(taylor_ashe):
    _, model = taylor_ashe
    f = [r.factor for r in model["factors"].orderBy("dev").collect()]
    assert f[:9] == pytest.approx(
        [3.490607, 1.747333, 1.457413, 1.173852, 1.103824, 1.086269, 1.053874, 1.076555, 1.017725], abs=1e-6
    )
    lad = model["ladder"].orderBy("origin_idx").collect()
    assert [r.ibnr for r in lad] == pytest.approx(
        [0, 94634, 469511, 709638, 984889, 1419459, 2177641, 3920301, 4278972, 4625811], abs=1
    )
    assert sum(r.latest for r in lad) == pytest.approx(34358090, abs=0.5)
    assert sum(r.ibnr for r in lad) == pytest.approx(18680855.61, abs=0.05)
    d = model["dispersion"].first()
    assert (d.n_obs, d.dof) == (55, 36)
    assert d.phi == pytest.approx(52601.3615, abs=1e-3)


def test_taylor_ashe_bootstrap_in_range(taylor_ashe):
    tri, model = taylor_ashe
    samples = boot.bootstrap_reserves(tri, BY, 999, 0, model=model).cache()
    s = margins.reserve_summary(samples, BY).first()
    # Centre and spread between runs of 999 replicates; four standard deviations allowed.
    assert abs(s.mean_ibnr - 18_869_000) < 4 * 93_000
    assert abs(s.sd_ibnr - 3_012_000) < 4 * 75_000
    assert abs(s.ibnr_75 - 20_740_000) < 4 * 140_000
    assert abs(s.ibnr_95 - 24_119_000) < 4 * 266_000
    m = {r.description: r.value for r in margins.risk_margins(
        margins.reserve_summary(samples, BY), margins.origin_quantiles(samples, BY), BY).collect()}
    assert abs(m[margins.DIVERSIFIED] - 1_871_000) < 4 * 93_000
    assert abs(m[margins.SUMMED] - 3_413_000) < 4 * 83_000


def test_bootstrap_repeatable_under_repartitioning(spark, taylor_ashe):
    tri, model = taylor_ashe
    a = boot.bootstrap_reserves(tri, BY, 50, 7, model=model)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = boot.bootstrap_reserves(tri.repartition(5), BY, 50, 7)
        rows_a = sorted((r.replicate, r.origin_idx, r.ibnr) for r in a.collect())
        rows_b = sorted((r.replicate, r.origin_idx, r.ibnr) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows_a == rows_b


def test_resampled_values_follow_the_pool(taylor_ashe):
    tri, model = taylor_ashe
    segs = boot.bootstrap_segments(model["residuals"], model["dispersion"], BY, 200, 0)
    pseudo = boot.resample_triangles(model["residuals"], segs, BY)
    pool = segs.first().pool
    rows = pseudo.collect()
    assert len(rows) == 200 * 55
    # Equal pool values (such as the two corner zeros) are one outcome of their summed weight.
    values = sorted(set(round(v, 9) for v in pool))
    weight = {v: sum(1 for p in pool if round(p, 9) == v) / len(pool) for v in values}
    counts = dict.fromkeys(values, 0)
    for r in rows:
        m = r.fitted
        if m == 0:
            assert r.pseudo_incremental == 0
            continue
        p = (r.pseudo_incremental - m) / abs(m) ** 0.5
        hits = [v for v in values if abs(v - p) < 1e-6 * max(1, abs(v))]
        assert hits
        counts[hits[0]] += 1
    n = sum(counts.values())
    for v, c in counts.items():
        sd = (n * weight[v] * (1 - weight[v])) ** 0.5
        assert abs(c - n * weight[v]) <= 4 * sd + 1


# Degenerate segments beside a regular one, all valued at the end of 2023.
DEGENERATE = [
    ("one cell", "100", 2023),
    ("two by two", "100,50;200", 2022),
    ("perfect fit", "100,100,200;200,200;400", 2021),
    ("zero first column", "0,100,50;0,200;0", 2021),
    ("recovery", "100,60,-10;120,50;90", 2021),
]


@pytest.fixture(scope="module")
def degenerate(spark):
    tri = triangles.calendar_triangle(segment_cells(_cells(spark, DEGENERATE)), BY).cache()
    return tri, cl.fit(tri, BY)


def test_degenerate_chain_ladder(degenerate):
    _, model = degenerate
    totals = {r.segment: r.ibnr for r in cl.ladder_totals(model["ladder"], BY).collect()}
    assert totals["one cell"] == 0
    assert totals["two by two"] == pytest.approx(100)
    assert totals["perfect fit"] == pytest.approx(1600)
    assert totals["zero first column"] == pytest.approx(100)
    f = {(r.segment, r.dev): r.factor for r in model["factors"].collect()}
    assert f[("zero first column", 0)] == 1.0
    assert [f[("recovery", d)] for d in range(3)] == pytest.approx([1.5, 0.9375, 1.0])
    rec = {r.origin_idx: r.ibnr for r in model["ladder"].where("segment = 'recovery'").collect()}
    assert rec[2022] < 0
    disp = {r.segment: r for r in model["dispersion"].collect()}
    assert disp["two by two"].dof == 0 and disp["two by two"].phi is None
    assert disp["perfect fit"].phi == pytest.approx(0, abs=1e-9)


def test_degenerate_bootstrap(degenerate):
    tri, model = degenerate
    samples = boot.bootstrap_reserves(tri, BY, 99, 0, model=model)
    summary = {r.segment: r for r in margins.reserve_summary(samples, BY).collect()}
    assert summary["one cell"].mean_ibnr is None
    assert summary["two by two"].mean_ibnr is None
    assert summary["perfect fit"].mean_ibnr == pytest.approx(1600)
    assert summary["perfect fit"].sd_ibnr == pytest.approx(0, abs=1e-6)
    m = margins.risk_margins(margins.reserve_summary(samples, BY), margins.origin_quantiles(samples, BY), BY)
    perfect = [r.value for r in m.where("segment = 'perfect fit'").collect()]
    assert perfect == pytest.approx([0, 0], abs=1e-6)
