"""Jobs agree with brute-force SQL statements of what they compute (sf0.01 tables)."""

import pytest

from riskloom.plans import application, behaviour, category_risk, custom, history, portfolio, quality, reference_sql
from tests.compare import assert_frames_match, duckdb_frame

CASES = [
    ("lookback_level_stats", history.run_lookback_level_stats, ["SK_ID_CURR"]),
    ("lookback_trend", history.run_lookback_trend, ["SK_ID_CURR"]),
    ("application_ratio_features", application.run_application_ratio_features, None),
    ("external_source_row_stats", application.run_external_source_row_stats, None),
    ("sentinel_cleaning", application.run_sentinel_cleaning, None),
    ("application_threshold_flags", application.run_application_threshold_flags, None),
    ("applicant_spine", quality.run_applicant_spine, ["SK_ID_CURR"]),
    ("application_key_audit", quality.run_application_key_audit, ["SK_ID_CURR"]),
    ("bureau_key_audit", quality.run_bureau_key_audit, ["SK_ID_BUREAU"]),
    ("recency_position", quality.run_recency_position, ["SK_ID_CURR", "position"]),
    ("orphan_balance_rows", quality.run_orphan_balance_rows, ["SK_ID_BUREAU"]),
    ("balance_duplicate_report", quality.run_balance_duplicate_report, ["SK_ID_BUREAU", "MONTHS_BALANCE"]),
    ("credit_history_coverage", quality.run_credit_history_coverage, ["SK_ID_CURR"]),
    ("lookback_level_distribution", quality.run_lookback_level_distribution, ["SK_ID_CURR"]),
    ("credit_portfolio_features", portfolio.run_credit_portfolio_features, ["SK_ID_CURR"]),
    ("custom_merged_features", custom.run_custom_merged_features, ["SK_ID_CURR"]),
    ("delinquency_roll_rates", portfolio.run_delinquency_roll_rates, ["from_level", "to_level"]),
    ("behaviour_training_set", behaviour.run_behaviour_training_set, ["SK_ID_CURR", "MONTHS_BALANCE"]),
    ("category_risk_encoding", category_risk.run_category_risk_encoding, None),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, key):
    expected = duckdb_frame(sf001, reference_sql(name))
    got = job(spark, sf001)
    assert_frames_match(got, expected, key or list(expected.columns))
