"""Person-records jobs against their DuckDB reference SQL at sf0.01."""

import pytest

from fieldgate.jobs import records as R
from tests.compare import assert_same

CASES = [
    (R.rule_not_null, R.RULE_NOT_NULL_SQL),
    (R.rule_not_empty, R.RULE_NOT_EMPTY_SQL),
    (R.rule_nested_field, R.RULE_NESTED_FIELD_SQL),
    (R.validate_collect_errors, R.VALIDATE_COLLECT_ERRORS_SQL),
    (R.validate_ok, R.VALIDATE_OK_SQL),
    (R.validate_ko, R.VALIDATE_KO_SQL),
    (R.violation_counts, R.VIOLATION_COUNTS_SQL),
    (R.quality_by_office_day, R.QUALITY_BY_OFFICE_DAY_SQL),
    (R.reject_rate_by_file, R.REJECT_RATE_BY_FILE_SQL),
    (R.run_quality_summary, R.RUN_QUALITY_SUMMARY_SQL),
    (R.top_reject_offices, R.TOP_REJECT_OFFICES_SQL),
    (R.error_signature_counts, R.ERROR_SIGNATURE_COUNTS_SQL),
    (R.add_fields_example, R.ADD_FIELDS_SQL),
    (R.dedupe_exact_rows, R.DEDUPE_EXACT_ROWS_SQL),
    (R.latest_event_per_id, R.LATEST_EVENT_PER_ID_SQL),
    (R.arrival_lag_by_day, R.ARRIVAL_LAG_BY_DAY_SQL),
    (R.field_profile, R.FIELD_PROFILE_SQL),
    (R.reject_rate_trend, R.REJECT_RATE_TREND_SQL),
    (R.office_variants, R.OFFICE_VARIANTS_SQL),
    (R.cross_file_retries, R.CROSS_FILE_RETRIES_SQL),
    (R.late_arrivals_by_file, R.LATE_ARRIVALS_BY_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
