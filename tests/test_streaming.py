"""Streaming jobs against their batch counterparts, with rows arriving out of order."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from starmart.plans import staging_checks
from starmart.streaming import counts, quality, users
from starmart.streaming.source import table_stream
from tests.oracle import spark_rows


def _split(src_base, name, out_dir, parts):
    """Write the table as a folder of part files, later batch dates first, to arrive out of order."""
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet")).sort_by([("batch_date", "descending")])
    folder = os.path.join(out_dir, f"{name}.parquet")
    os.makedirs(folder)
    for i in range(parts):
        pq.write_table(table.take(list(range(i, table.num_rows, parts))), os.path.join(folder, f"part-{i:05d}.parquet"))


@pytest.fixture(scope="module")
def split_dir(sf001, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("split"))
    _split(sf001, "landed_users", d, 4)
    _split(sf001, "api_responses", d, 3)
    return d


def _arriving(split_dir, name, target, files):
    """Copy some part files of a table to where a stream watches."""
    os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
    for i in files:
        shutil.copy(f"{split_dir}/{name}.parquet/part-{i:05d}.parquet", f"{target}/{name}.parquet")


def test_quality_report_matches_batch_report_after_restart(spark, sf001, split_dir, scratch):
    root = scratch + "/q"
    for files in ((0, 1), (2, 3)):  # the restart finds the rest
        _arriving(split_dir, "landed_users", scratch + "/partial", files)
        quality.maintain_report(table_stream(spark, scratch + "/partial", "landed_users", max_files=1), root, root + "/_checkpoint")
    got = spark.read.parquet(root + "/report").select("batch_date", "check_name", "violations", "passed")
    assert spark_rows(got) == spark_rows(staging_checks.staging_quality_gate(spark, sf001))


def test_an_unreadable_state_index_stops_the_stream(spark, split_dir, scratch):
    root = scratch + "/q"
    _arriving(split_dir, "landed_users", scratch + "/partial", (0,))
    quality.maintain_report(table_stream(spark, scratch + "/partial", "landed_users"), root, root + "/_checkpoint")
    for folder, _, files in os.walk(root + "/state_index"):
        for name in files:
            if name.endswith(".parquet"):
                with open(os.path.join(folder, name), "wb") as f:
                    f.write(b"deliberately damaged for the test")
                if os.path.exists(crc := os.path.join(folder, f".{name}.crc")):
                    os.remove(crc)
    _arriving(split_dir, "landed_users", scratch + "/partial", (1,))
    with pytest.raises(Exception, match="(?i)parquet"):
        quality.maintain_report(table_stream(spark, scratch + "/partial", "landed_users"), root, root + "/_checkpoint")


def test_user_stream_is_order_independent(spark, sf001, split_dir):
    one = users.stream_dim_users_upsert(spark, sf001)
    stream = table_stream(spark, split_dir, "landed_users", max_files=1)
    root = split_dir + "-users"
    users.maintain_state(stream, root + "/updates", root + "/_checkpoint")
    many = users.apply_state(spark.read.parquet(os.path.join(sf001, "warehouse_users.parquet")), users.current_state(spark, root + "/updates"))
    cols = ["user_uuid", "username", "email", "phone", "updated_at"]
    assert spark_rows(one.select(*cols)) == spark_rows(many.select(*cols))


def test_windowed_counts_cover_every_row(spark, sf001, split_dir):
    df = counts.stream_windowed_record_counts(spark, split_dir)
    total = spark.read.parquet(os.path.join(sf001, "landed_users.parquet")).count()
    assert df.agg({"rows": "sum"}).first()[0] == total
