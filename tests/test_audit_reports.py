import pytest
from pyspark.sql import functions as F

from starmart.plans import audit_reports as ar
from tests.oracle import assert_same

CASES = [
    (ar.incoming_length_audit, ar.INCOMING_LENGTH_AUDIT_SQL),
    (ar.username_load_failures, ar.USERNAME_LOAD_FAILURES_SQL),
    (ar.coordinate_cast_failures, ar.COORDINATE_CAST_FAILURES_SQL),
    (ar.column_null_profile, ar.COLUMN_NULL_PROFILE_SQL),
    (ar.batch_acceptance_report, ar.BATCH_ACCEPTANCE_REPORT_SQL),
    (ar.not_null_audit, ar.NOT_NULL_AUDIT_SQL),
    (ar.length_audit, ar.LENGTH_AUDIT_SQL),
    (ar.key_audit, ar.KEY_AUDIT_SQL),
    (ar.foreign_key_audit, ar.FOREIGN_KEY_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_audit_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_audit_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), sql, odd)


def test_constraint_summary_is_consistent(spark, sf001):
    rows = {r.constraint_name: r for r in ar.constraint_audit_summary(spark, sf001).collect()}
    assert len(rows) == 6 + 18 + 5 + 4
    keys = {r.constraint_name: r for r in ar.key_audit(spark, sf001).collect()}
    pk = keys["pk_dim_users"]
    assert rows["pk_dim_users"].violations == pk.null_key_rows + pk.duplicate_rows
    assert rows["uq_fact_user"].violations == keys["uq_fact_user"].duplicate_rows
    fk = ar.foreign_key_audit(spark, sf001).where("constraint_name = 'fk_user'").count()
    assert rows["fk_user"].violations == fk
    assert all(r.passed == (r.violations == 0) for r in rows.values())


def test_constraint_summary_counts_broken_fact_keys(spark, sf0001, scratch):
    for name in (ar.USERS, ar.LOCATIONS, ar.FACTS):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == ar.FACTS:  # keys broken on purpose: off midnight, before the calendar, after it, missing, repeated, without parent
            table = table.limit(12).unionByName(table.limit(3)).withColumn("n", F.monotonically_increasing_id() % 7)
            for key, shift in (("dob_date_key", "array(0, 1, -2000000000, 0, 86400, 0, NULL)[n]"), ("reg_date_key", "array(0, 0, 0, 900000000, -1, NULL, 0)[n]")):
                table = table.withColumn(key, F.expr(f"CAST(1200009600 - 1200009600 % 86400 + {shift} AS INT)"))
            table = table.withColumn("user_uuid", F.expr("CASE n WHEN 2 THEN 'nobody' WHEN 3 THEN NULL ELSE user_uuid END"))
            table = table.withColumn("location_key", F.expr("CASE n WHEN 1 THEN -5 WHEN 4 THEN NULL ELSE location_key END")).drop("n")
        table.write.parquet(f"{scratch}/{name}.parquet")
    found = {r.constraint_name: r.violations for r in ar.constraint_audit_summary(spark, scratch).collect()}
    orphans = ar.foreign_key_audit(spark, scratch).groupBy("constraint_name").count().collect()
    assert len(orphans) == 4
    for r in orphans:
        assert found[r["constraint_name"]] == r["count"]
    for r in ar.key_audit(spark, scratch).collect():
        assert found[r.constraint_name] == r.null_key_rows + r.duplicate_rows
    assert found["uq_fact_user"] > 0 and found["pk_fact"] > 0
