"""Operators on small batches built here (every record is made up for the tests)."""

import datetime as dt

import pytest

from starmart.operators import calendar, checks, quality, star
from starmart.schema import STAGING_USERS, ddl
from starmart.sources.warehouse import Warehouse

STAGING = ddl(STAGING_USERS)
B = dt.date(2026, 6, 1)
AS_OF = dt.datetime(2026, 6, 2)


def row(uuid, **kw):
    base = dict(
        batch_date=B, uuid=uuid, username="tern_41", title="Mx", first_name="Ilvar", last_name="Quenby",
        gender=None, email="ilvar@quenby.example", phone="+00 5550", cell=None,
        nationality="NZ", street_number=7, street_name="Lantern Quay", city="Orrest", state="Vell",
        country="Norland", postcode="QV-19", latitude="-41.25", longitude="174.5", timezone_offset="+12:00",
        timezone_desc="made up", dob_date="2008-02-29", dob_age=18, registered_date="2020-01-01", registered_age=6,
    )
    base.update(kw)
    return tuple(base[name] for name, _ in STAGING_USERS)


def staged(spark, rows):
    return spark.createDataFrame(rows, STAGING)


def empty(spark, table):
    return spark.createDataFrame([], star.ddl_of(table))


def test_empty_staging_fails_only_not_empty(spark):
    counts = quality.check_counts_single(staged(spark, []))
    assert counts == {"dq_staging_not_empty": 1, "dq_no_null_uuid": 0, "dq_no_duplicate_uuid": 0,
                      "dq_required_fields_present": 0, "dq_valid_dates": 0}
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce(counts)
    assert err.value.failed == ["dq_staging_not_empty"]


def test_two_null_uuids_fail_key_checks_and_tab_email_passes(spark):
    rows = [row(None), row(None), row("a", email="\t"), row("b", email="   ")]
    counts = quality.check_counts_single(staged(spark, rows))
    assert counts["dq_no_null_uuid"] == 2 and counts["dq_no_duplicate_uuid"] == 1
    assert counts["dq_required_fields_present"] == 1


def test_upsert_overwrites_with_null_and_keeps_username(spark):
    users = spark.createDataFrame(
        [("a", "oldname", None, "Ilva", "Quen", None, "old@quenby.example", "111", "222", "AU", dt.datetime(2026, 1, 1)),
         ("z", None, None, "Osk", "Brell", None, "z@brell.example", "333", "444", "NO", dt.datetime(2026, 1, 1))],
        star.ddl_of("dim_users"),
    )
    out = star.load_users(users, staged(spark, [row("a", username="newname", phone=None), row("n")]), AS_OF)
    got = {r.user_uuid: r for r in out.collect()}
    assert got["a"].username == "oldname" and got["a"].phone is None and got["a"].email == "ilvar@quenby.example"
    assert got["a"].updated_at == AS_OF and got["z"].updated_at == dt.datetime(2026, 1, 1)
    assert got["n"].username == "tern_41" and len(got) == 3


def test_upsert_refuses_repeated_uuid_and_long_username(spark):
    users = empty(spark, "dim_users")
    with pytest.raises(star.LoadAuditError):
        star.load_users(users, staged(spark, [row("a"), row("a")]), AS_OF)
    with pytest.raises(star.LoadAuditError):
        star.load_users(users, staged(spark, [row("a", username="u" * 151)]), AS_OF)


def test_locations_first_uuid_wins_and_null_keys_repeat(spark):
    rows = [row("b", city="Later"), row("a", city="First"), row("c", street_number=None), row("d", street_number=None)]
    locs = star.load_locations(empty(spark, "dim_locations"), staged(spark, rows))
    got = locs.collect()
    complete = [r for r in got if r.street_number is not None]
    assert len(complete) == 1 and complete[0].city == "First"
    assert len([r for r in got if r.street_number is None]) == 2
    assert sorted(r.location_key for r in got) == [1, 2, 3]
    again = star.load_locations(locs, staged(spark, rows))
    assert again.count() == 2 and sorted(r.location_key for r in again.collect()) == [4, 5]


@pytest.mark.parametrize("latitude", ["1000", "12.5\n", "12,5", ""])
def test_locations_refuse_unreadable_coordinates(spark, latitude):
    with pytest.raises(star.LoadAuditError):
        star.load_locations(empty(spark, "dim_locations"), staged(spark, [row("a", latitude=latitude)]))


def test_fact_keys_and_ages_for_a_leap_day_birth(spark):
    s = staged(spark, [row("a"), row("old", dob_date="2005-12-31"), row("nokey", street_number=None)])
    locs = star.load_locations(empty(spark, "dim_locations"), s)
    facts = star.load_facts(empty(spark, "fact_user_registrations"), locs, calendar.calendar(spark), s,
                            dt.datetime(2026, 6, 8))
    got = facts.collect()
    assert [r.user_uuid for r in got] == ["a"]
    r = got[0]
    assert (r.dob_date_key, r.reg_date_key) == (1204243200, 1577836800)
    assert (r.age_at_registration, r.current_age, r.registered_years) == (11, 18, 11)
    again = star.load_facts(facts, locs, calendar.calendar(spark), s, dt.datetime(2026, 6, 9))
    assert again.count() == 0


def test_custom_check_truthiness(spark):
    s = staged(spark, [row("a")])
    rules = [
        ("bool_true", "SELECT true FROM staging_users"),
        ("one", "SELECT 1 FROM staging_users"),
        ("one_point_zero", "SELECT 1.0 FROM staging_users"),
        ("text_one", "SELECT '1' FROM staging_users"),
        ("text_t", "SELECT 't' FROM staging_users"),
        ("text_true", "SELECT 'true' FROM staging_users"),
        ("null", "SELECT CAST(NULL AS BOOLEAN) FROM staging_users"),
        ("zero", "SELECT 0 FROM staging_users"),
        ("two", "SELECT 2 FROM staging_users"),
        ("upper_true", "SELECT 'TRUE' FROM staging_users"),
        ("padded", "SELECT ' t' FROM staging_users"),
        ("no_rows", "SELECT 1 FROM staging_users WHERE 1 = 0"),
        ("count_check", "SELECT COUNT(*) = 1 FROM staging_users"),
        ("semicolon", "SELECT COUNT(*) = 1 FROM staging_users;  "),
        ("first_column", "SELECT * FROM staging_users"),
        ("broken", "SELEC nothing FROM staging_users"),
        ("fails_while_running", "SELECT CAST(username AS INT) = 1 FROM staging_users"),
        ("almost_one", "SELECT 1.00000000000000000001 FROM staging_users"),
        ("double_one", "SELECT 1e0 FROM staging_users"),
    ]
    out = {r.rule_name: (r.outcome, r.passed) for r in checks.run_checks(spark, s, [B], rules).collect()}
    passing = {"bool_true", "one", "one_point_zero", "text_one", "text_t", "text_true", "count_check", "semicolon", "double_one"}
    for name, _ in rules:
        if name in passing:
            assert out[name] == ("pass", True), name
        elif name == "no_rows":
            assert out[name] == ("no_rows", False)
        else:
            assert out[name] == ("fail", False), name


def test_registered_years_option_counts_to_as_of(spark):
    s = staged(spark, [row("a")])
    locs = star.load_locations(empty(spark, "dim_locations"), s)
    new = star.new_facts(empty(spark, "fact_user_registrations"), locs, calendar.calendar(spark), s,
                         dt.datetime(2026, 6, 8), registered_years_to_as_of=True).first()
    assert (new.age_at_registration, new.registered_years) == (11, 6)


def test_null_street_number_repeats_by_default_and_not_with_null_safe_keys(spark):
    s = staged(spark, [row("a", street_number=None)])
    cal = calendar.calendar(spark)
    first = star.load_locations(empty(spark, "dim_locations"), s)
    again = star.load_locations(first, s)
    assert first.count() == 1 and again.count() == 1  # inserted again on every load
    facts = star.load_facts(empty(spark, "fact_user_registrations"), first.unionByName(again), cal, s, AS_OF)
    assert facts.count() == 0  # never matches
    safe_first = star.load_locations(empty(spark, "dim_locations"), s, null_safe_keys=True)
    assert star.load_locations(safe_first, s, null_safe_keys=True).count() == 0
    safe_facts = star.load_facts(empty(spark, "fact_user_registrations"), safe_first, cal, s, AS_OF, null_safe_keys=True)
    assert safe_facts.count() == 1


def test_a_rule_that_fails_on_one_batch_keeps_its_other_verdicts(spark):
    other = dt.date(2026, 6, 3)
    s = staged(spark, [row("a", username="1"), row("b", batch_date=other)])
    rules = [("numeric", "SELECT CAST(username AS INT) = 1 FROM staging_users"), ("any", "SELECT COUNT(*) = 1 FROM staging_users")]
    out = {(r.batch_date, r.rule_name): r.passed for r in checks.run_checks(spark, s, [B, other], rules).collect()}
    assert out == {(B, "numeric"): True, (other, "numeric"): False, (B, "any"): True, (other, "any"): True}


def test_checks_on_all_batches_at_once_agree_with_single_batches(spark, sf0001, monkeypatch):
    from starmart.sources import tables

    landed = tables.landed_users(spark, sf0001)
    dates = [r.batch_date for r in landed.select("batch_date").distinct().sort("batch_date").limit(12).collect()]
    rules = [(r.rule_name, r.sql_text) for r in tables.quality_rules(spark, sf0001).collect()]
    rules += [
        ("repeats", "WITH r AS (SELECT uuid FROM staging_users GROUP BY uuid HAVING count(*) > 1) SELECT count(*) = 0 FROM r;"),
        ("joined", "SELECT count(*) > 0 FROM staging_users a JOIN staging_users b ON a.uuid = b.uuid AND a.email <> b.email"),
        ("ranked", "SELECT rank() OVER (ORDER BY username) = 1, username FROM staging_users ORDER BY username LIMIT 1"),
        ("any_row", "SELECT true FROM staging_users WHERE dob_date IS NULL"),
        ("cast", "SELECT max(CAST(latitude AS DOUBLE)) < 90 FROM staging_users"),
        ("unknown", "SELECT no_such_column FROM staging_users"),
    ]
    verdicts = lambda: sorted(map(tuple, checks.run_checks(spark, landed, dates, rules).collect()))
    together = verdicts()
    monkeypatch.setattr(checks, "lateral_statement", lambda *_: "SELECT no_such_column")
    assert together == verdicts() and len(together) == len(dates) * len(rules)


def test_keys_of_a_large_load_are_shuffled_not_broadcast(spark, scratch):
    batch = staged(spark, [row("")]).drop("uuid").crossJoin(spark.range(150_000).selectExpr("md5(string(id)) AS uuid"))
    wh = Warehouse(spark, scratch)
    batch = wh.replace_staging(batch)
    wh.write("dim_users", star.changed_users(wh.read("dim_users"), batch, AS_OF), B)
    changed = star.changed_users(wh.read("dim_users"), batch, AS_OF)
    known = wh.read("dim_users").select("user_uuid")
    new = star.new_facts(known, wh.read("dim_locations"), calendar.calendar(spark), batch, AS_OF)
    broadcasts = [f._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") for f in (known, changed, new)]
    assert broadcasts == [0, 0, 2]  # the two calendar lookups
    assert (known.count(), changed.count(), new.count()) == (150_000, 150_000, 0)
