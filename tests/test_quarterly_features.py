"""Tests for the input split size that limits each task to a few months when writing month-partitioned features."""

from fleetmart.sources.store import DatePartitioning
from fleetmart.sources.writer_options import file_per_folder


def test_wide_table_write_uses_small_input_splits(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with file_per_folder(spark, 429):
        assert spark.conf.get(conf_key, None) == "32m"
    with file_per_folder(spark, 80):
        assert spark.conf.get(conf_key, None) is None
