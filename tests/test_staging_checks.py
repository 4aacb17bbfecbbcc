from starmart.plans import staging_checks as sc
from tests.oracle import assert_same


def test_staging_quality_gate(spark, sf001):
    assert_same(sc.staging_quality_gate(spark, sf001), sc.STAGING_QUALITY_GATE_SQL, sf001)


def test_dq_duplicate_uuids(spark, sf001):
    assert_same(sc.dq_duplicate_uuids(spark, sf001), sc.DQ_DUPLICATE_UUIDS_SQL, sf001)


def test_dq_violation_rows(spark, sf001, scratch):
    df = sc.dq_violation_rows(spark, sf001, quarantine=scratch + "/q")
    assert_same(df, sc.DQ_VIOLATION_ROWS_SQL, sf001)


def test_quality_gate_on_odd(spark, odd):
    assert_same(sc.staging_quality_gate(spark, odd), sc.STAGING_QUALITY_GATE_SQL, odd)
    assert_same(sc.dq_duplicate_uuids(spark, odd), sc.DQ_DUPLICATE_UUIDS_SQL, odd)
