import pytest
from tests.oracle import assert_same


def test_windowed_counts_match_sql(spark, sf001):
    from starmart.streaming import counts

    assert_same(counts.stream_windowed_record_counts(spark, sf001), counts.STREAM_WINDOWED_RECORD_COUNTS_SQL, sf001)


def test_replay_batch_report_matches_sql(spark, sf001):
    from starmart.plans import daily

    assert_same(daily.replay_batch_report(spark, sf001), daily.REPLAY_BATCH_REPORT_SQL, sf001)
