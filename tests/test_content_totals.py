"""Tests for comparing wide tables using checksums over batches of columns."""

from fleetmart.operators.sets import content_checksums
from tests.comparison import get_physical_plan


def test_batched_checksums_detect_changed_or_swapped_values(spark):
    value_columns = [f"v{index}" for index in range(45)]
    overrides = {
        "v7": "if(copy = 2, 2 - key, key)",
        "v44": "if(copy = 3 AND key = 0, NULL, key)",
        "v0": "if(copy = 4 AND key = 1, 9, key)",
    }
    keys_df = spark.range(15, numPartitions=1).selectExpr(
        "id div 3 AS copy", "id % 3 AS key"
    )
    df = keys_df.selectExpr(
        "*", *(f"{overrides.get(name, 'key')} AS {name}" for name in value_columns)
    )
    checksums_df = content_checksums(
        df, ["copy"], ["key", *value_columns], ["key"], odd=df.key == 1
    )
    assert get_physical_plan(checksums_df).count("Range") == 3
    rows = sorted(checksums_df.collect())
    assert {(row.content.rows, row.odd) for row in rows} == {(3, 1)}
    assert [row.content == rows[0].content for row in rows] == [
        True,
        True,
        False,
        False,
        False,
    ]
