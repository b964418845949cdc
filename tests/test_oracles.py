"""Jobs against their SQL statements, run by DuckDB over the same tables."""

import duckdb
import pytest
from compare import assert_same

from runoff.plans import claims, ledger, premiums, runs, segments

TABLES = ("claim_payments", "payment_uploads", "loss_triangles", "reserve_runs", "premium_register")

CASES = [
    (claims.periods_yearly, claims.PERIODS_YEARLY_SQL),
    (claims.periods_quarterly, claims.PERIODS_QUARTERLY_SQL),
    (claims.periods_monthly, claims.PERIODS_MONTHLY_SQL),
    (claims.incremental_triangle_yearly, claims.INCREMENTAL_TRIANGLE_YEARLY_SQL),
    (claims.incremental_triangle_quarterly, claims.INCREMENTAL_TRIANGLE_QUARTERLY_SQL),
    (claims.cumulative_triangle_yearly, claims.CUMULATIVE_TRIANGLE_YEARLY_SQL),
    (claims.cumulative_triangle_quarterly, claims.CUMULATIVE_TRIANGLE_QUARTERLY_SQL),
    (claims.incremental_triangle_monthly, claims.INCREMENTAL_TRIANGLE_MONTHLY_SQL),
    (claims.cumulative_triangle_monthly, claims.CUMULATIVE_TRIANGLE_MONTHLY_SQL),
    (claims.incremental_triangle_observed, claims.INCREMENTAL_TRIANGLE_OBSERVED_SQL),
    (claims.cumulative_triangle_observed, claims.CUMULATIVE_TRIANGLE_OBSERVED_SQL),
    (claims.development_curves, claims.DEVELOPMENT_CURVES_SQL),
    (claims.development_factors, claims.DEVELOPMENT_FACTORS_SQL),
    (claims.chain_ladder, claims.CHAIN_LADDER_SQL),
    (claims.pearson_residuals, claims.PEARSON_RESIDUALS_SQL),
    (claims.dispersion, claims.DISPERSION_SQL),
    (claims.class_reserve_overview, claims.CLASS_RESERVE_OVERVIEW_SQL),
    (claims.chain_ladder_as_at_year_ends, claims.CHAIN_LADDER_AS_AT_YEAR_ENDS_SQL),
    (claims.expected_payments_by_calendar_year, claims.EXPECTED_PAYMENTS_BY_CALENDAR_YEAR_SQL),
    (claims.portfolio_kpis, claims.PORTFOLIO_KPIS_SQL),
    (claims.payments_preview, claims.PAYMENTS_PREVIEW_SQL),
    (claims.claims_by_class, claims.CLAIMS_BY_CLASS_SQL),
    (claims.paid_by_class, claims.PAID_BY_CLASS_SQL),
    (claims.payment_summary, claims.PAYMENT_SUMMARY_SQL),
    (claims.payment_summary_unscaled, claims.PAYMENT_SUMMARY_UNSCALED_SQL),
    (claims.statutory_classes, claims.STATUTORY_CLASSES_SQL),
    (claims.loss_years_by_class, claims.LOSS_YEARS_BY_CLASS_SQL),
    (claims.valuation_extract_quarterly, claims.VALUATION_EXTRACT_QUARTERLY_SQL),
    (claims.valuation_extract_monthly, claims.VALUATION_EXTRACT_MONTHLY_SQL),
    (claims.outlier_fences, claims.OUTLIER_FENCES_SQL),
    (claims.remove_outliers, claims.REMOVE_OUTLIERS_SQL),
    (runs.select_cohort, runs.SELECT_COHORT_SQL),
    (runs.runs_outlier_fences, runs.RUNS_OUTLIER_FENCES_SQL),
    (runs.runs_cumulative_triangles, runs.RUNS_CUMULATIVE_TRIANGLES_SQL),
    (runs.runs_chain_ladder, runs.RUNS_CHAIN_LADDER_SQL),
    (segments.segment_cumulative_triangles, segments.SEGMENT_CUMULATIVE_TRIANGLES_SQL),
    (segments.segment_development_factors, segments.SEGMENT_DEVELOPMENT_FACTORS_SQL),
    (segments.market_factor_reserves, segments.MARKET_FACTOR_RESERVES_SQL),
    (segments.segment_tail_reserves, segments.SEGMENT_TAIL_RESERVES_SQL),
    (premiums.gross_earned_premium, premiums.GROSS_EARNED_PREMIUM_SQL),
    (premiums.unearned_premium_reserve, premiums.UNEARNED_PREMIUM_RESERVE_SQL),
    (premiums.loss_ratio_report, premiums.LOSS_RATIO_REPORT_SQL),
    (premiums.exposure_based_reserves, premiums.EXPOSURE_BASED_RESERVES_SQL),
    (ledger.cleaned_ledger_reserves, ledger.CLEANED_LEDGER_RESERVES_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    actual = job(spark, path).toPandas()
    expected = _duck(path).execute(sql).df()
    assert_same(actual, expected, rel=1e-9)
