"""Tests for pairwise statistics computed from pre-aggregated pair counts."""

from fleetmart.operators.columnwise import count_pairs
from fleetmart.operators.pair_moments import pairwise_stats
from tests.comparison import collect_row_counts


def test_weighted_pair_stats_exactly_match_row_level_stats(spark):
    df = spark.range(1001, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 'MC1', NULL) AS model",
        "CAST(1000000000000000000000000BD + nullif(id % 7, 0) AS DECIMAL(38, 6)) AS x",
        "CAST(-(id % 7) - id % 3 AS DECIMAL(38, 6)) AS y",
    )
    counts = count_pairs(df, ["model"], {5: ("x", "y")}, "attribute")
    assert collect_row_counts(counts.drop("attribute")) == collect_row_counts(
        df.dropna(subset="x").groupBy(*df.columns).count()
    )
    weighted_stats = pairwise_stats(counts, ["model"], [("a", "b")], weight="rows")
    assert collect_row_counts(weighted_stats) == collect_row_counts(
        pairwise_stats(df, ["model"], [("x", "y")])
    )
