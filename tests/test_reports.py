import pytest

from payvault.plans import rates, reference_sql, reports
from tests.compare import assert_matches_sql
from tests.conftest import duck

REPORT_JOBS = {
    "rate_asof_lookup": reports.rate_asof_lookup_job,
    "account_daily_activity": reports.account_daily_activity_job,
    "top_senders_daily": reports.top_senders_daily_job,
    "net_position_by_account": reports.net_position_by_account_job,
    "turnover_by_country": reports.turnover_by_country_job,
    "turnover_by_type": reports.turnover_by_type_job,
    "turnover_change_drivers": reports.turnover_change_drivers_job,
    "rolling_7day_turnover": reports.rolling_7day_turnover_job,
    "turnover_anomalies": reports.turnover_anomalies_job,
    "chargeback_rate": reports.chargeback_rate_job,
    "operation_latest_status": reports.operation_latest_status_job,
    "stuck_operations": reports.stuck_operations_job,
    "status_transitions": reports.status_transitions_job,
    "amount_revision_report": reports.amount_revision_report_job,
    "sender_cohorts": reports.sender_cohorts_job,
    "burst_senders": reports.burst_senders_job,
    "staging_dedup": reports.staging_dedup_job,
    "status_as_of_day": reports.status_as_of_day_job,
    "mart_refresh_affected_days": reports.mart_refresh_affected_days_job,
    "rate_validity_intervals": rates.rate_validity_intervals_job,
    "rate_upsert": rates.rate_upsert_job,
    "rate_inverse_consistency": rates.rate_inverse_consistency_job,
    "rate_gap_report": rates.rate_gap_report_job,
}


@pytest.mark.parametrize("name", ["account_daily_activity", "status_transitions", "staging_dedup", "chargeback_rate"])
def test_report_on_odd_rows(spark, odd, name):
    assert_matches_sql(REPORT_JOBS[name](spark, odd), duck(odd), reference_sql(name), name)


def test_rate_upsert_does_not_depend_on_order_or_split(spark, sf001):
    from tests.compare import assert_same_rows, spark_rows

    cur = spark.read.parquet(f"{sf001}/stg_currencies.parquet")
    empty = rates.staged_as_current(cur).limit(0)
    whole = rates.merge_rates(empty, cur)
    hi = cur.agg({"id": "max"}).collect()[0][0]
    parts = [cur.where(f"id % 3 = {k}") for k in range(3)]
    forward = empty
    for p in parts:
        forward = rates.merge_rates(forward, p)
    backward = empty
    for p in reversed([cur.where(f"id > {hi // 2}"), cur.where(f"id <= {hi // 2}")]):
        backward = rates.merge_rates(backward, p)
    again = rates.merge_rates(whole, cur)
    for other in (forward, backward, again):
        assert_same_rows(spark_rows(other), spark_rows(whole), "upsert")
