import pytest

from starmart.plans import history_reports as hr
from starmart.plans import warehouse_reports as wr
from tests.oracle import assert_same, duck

CASES = [
    (hr.exact_duplicate_records, hr.EXACT_DUPLICATE_RECORDS_SQL),
    (hr.late_arriving_records, hr.LATE_ARRIVING_RECORDS_SQL),
    (hr.missing_batch_dates, hr.MISSING_BATCH_DATES_SQL),
    (hr.batch_volume_profile, hr.BATCH_VOLUME_PROFILE_SQL),
    (hr.latest_user_state, hr.LATEST_USER_STATE_SQL),
    (hr.user_attribute_changes, hr.USER_ATTRIBUTE_CHANGES_SQL),
    (hr.users_who_moved, hr.USERS_WHO_MOVED_SQL),
    (hr.shared_address_occupancy, hr.SHARED_ADDRESS_OCCUPANCY_SQL),
    (hr.completed_years_ages, hr.COMPLETED_YEARS_AGES_SQL),
    (hr.fact_unmatched_rows, hr.FACT_UNMATCHED_ROWS_SQL),
    (hr.unmatched_reason_summary, hr.UNMATCHED_REASON_SUMMARY_SQL),
    (wr.username_collisions, wr.USERNAME_COLLISIONS_SQL),
    (wr.email_domain_summary, wr.EMAIL_DOMAIN_SUMMARY_SQL),
    (wr.users_by_nationality_gender, wr.USERS_BY_NATIONALITY_GENDER_SQL),
    (wr.registration_star_view, wr.REGISTRATION_STAR_VIEW_SQL),
    (wr.registrations_by_country_year, wr.REGISTRATIONS_BY_COUNTRY_YEAR_SQL),
    (wr.age_at_registration_distribution, wr.AGE_AT_REGISTRATION_DISTRIBUTION_SQL),
    (wr.weekend_registration_share, wr.WEEKEND_REGISTRATION_SHARE_SQL),
    (wr.current_age_as_of, wr.CURRENT_AGE_AS_OF_SQL),
    (wr.generate_calendar, wr.GENERATE_CALENDAR_SQL),
    (wr.landing_storage_by_date, wr.LANDING_STORAGE_BY_DATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), sql, odd)


def test_distinct_user_estimates_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT batch_date, count(DISTINCT uuid) FROM landed_users GROUP BY 1").fetchall())
    got = {r.batch_date: r.approx_distinct_uuids for r in hr.approx_distinct_users_per_batch(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_email_domain_estimates_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT lower(split_part(email, '@', -1)), count(DISTINCT lower(email)) FROM landed_users "
        "WHERE strpos(email, '@') > 0 AND split_part(email, '@', -1) <> '' GROUP BY 1").fetchall())
    got = {r.domain: r.approx_emails for r in hr.approx_distinct_emails_by_domain(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_age_quantiles_within_rank_error(spark, sf001):
    ages = sorted(r[0] for r in duck(sf001).execute(
        "SELECT age_at_registration FROM warehouse_registrations WHERE age_at_registration IS NOT NULL").fetchall())
    n = len(ages)
    rows = wr.approx_age_quantiles(spark, sf001).collect()
    assert [r.q for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        positions = [i + 1 for i, a in enumerate(ages) if a == r.value]
        assert positions, r
        assert min(abs(p - r.q * n) for p in positions) <= 0.01 * n + 1
