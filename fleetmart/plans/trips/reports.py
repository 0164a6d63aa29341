"""Reports on trip loads, data quality, revenue and demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    lit,
    to_date,
    trunc,
    when,
)

from fleetmart.functions.dates import is_weekend
from fleetmart.functions.numeric import percent
from fleetmart.operators.checks import check_accepted_values
from fleetmart.operators.dimensions import describe_code, period_of_day
from fleetmart.operators.ranking import top_per_group
from fleetmart.operators.sets import union_all
from fleetmart.plans.trips.load import SUCCESS
from fleetmart.schemas.trips import (
    CODE_DIMENSIONS,
    DAY_PERIODS,
    PAYMENT_LABELS,
    PICKUP_TIME_COLUMN,
)

_PERIOD_COLUMNS = ("source_year", "source_month")
_LINEAGE_TO_LOG_COLUMNS = {
    "_source_year": "source_year",
    "_source_month": "source_month",
    "_source_file": "source_file",
}


def build_ingestion_report(log_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Reconcile row counts between the load log and the raw table by month.

    A file is mismatched if it was loaded twice, has no log entry, or has an incorrect logged row count.
    """
    expected_df = log_df.filter(col("status") == SUCCESS).select(
        *_PERIOD_COLUMNS, "source_file", "row_count", lit(True).alias("logged")
    )
    actual_df = raw_df.withColumnsRenamed(_LINEAGE_TO_LOG_COLUMNS).select(
        *_PERIOD_COLUMNS, "source_file", PICKUP_TIME_COLUMN, lit(False).alias("logged")
    )
    file_stats_df = (
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy(*_PERIOD_COLUMNS, "source_file")
        .agg(
            count_if("logged").alias("entries"),
            _sum_or_zero("row_count").alias("claimed"),
            count_if(~col("logged")).alias("held"),
            F.min(PICKUP_TIME_COLUMN).alias("first"),
            F.max(PICKUP_TIME_COLUMN).alias("last"),
        )
    )
    return file_stats_df.groupBy(*_PERIOD_COLUMNS).agg(
        F.sum("entries").alias("success_entries"),
        F.sum("claimed").alias("logged_rows"),
        count_if(col("held") > 0).alias("raw_files"),
        F.sum("held").alias("raw_rows"),
        F.min("first").alias("min_pickup"),
        F.max("last").alias("max_pickup"),
        count_if(col("claimed") != col("held")).alias("mismatched_files"),
    )


def summarise_loads(monthly_df: DataFrame) -> DataFrame:
    """Roll up the output of ``build_ingestion_report`` by year. The grand total row has a null year."""
    return monthly_df.rollup("source_year").agg(
        count_if(col("success_entries") > 0).alias("loaded_months"),
        *(
            F.sum(name).alias(name)
            for name in ("success_entries", "logged_rows", "raw_rows")
        ),
        F.min("min_pickup").alias("min_pickup"),
        F.max("max_pickup").alias("max_pickup"),
    )


def summarise_update(
    raw_before_df: DataFrame, raw_after_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Compute a monthly update's control totals per source period: raw rows, new rows and fact table totals."""
    sources = {
        "before": raw_before_df.select(*_LINEAGE_TO_LOG_COLUMNS),
        "raw": raw_after_df.select(*_LINEAGE_TO_LOG_COLUMNS),
        "fact": fact_df,
    }
    tagged_dfs = [df.withColumn("side", lit(name)) for name, df in sources.items()]
    combined_df = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .unionByName(tagged_dfs[2], allowMissingColumns=True)
        .withColumnsRenamed(_LINEAGE_TO_LOG_COLUMNS)
    )
    is_raw_before, is_raw_after, is_fact = (col("side") == name for name in sources)
    is_missing_zone = (
        col("pickup_location_key").isNull() | col("dropoff_location_key").isNull()
    )
    return combined_df.groupBy(*_PERIOD_COLUMNS).agg(
        count_if(is_raw_after).alias("raw_rows"),
        (count_if(is_raw_after) - count_if(is_raw_before)).alias("new_rows"),
        count_if(is_fact).alias("trip_count"),
        count_if(is_fact & is_missing_zone).alias("unzoned_trips"),
        _sum_or_zero("total_amount").alias("total_amount"),
        _sum_or_zero("trip_duration_minutes").alias("total_minutes"),
    )


def find_key_violations(raw_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Find orphan zone IDs and unknown codes, with row and file counts for each value."""
    violations = {}
    for field in ("pulocationid", "dolocationid"):
        orphans_df = raw_df.dropna(subset=field).join(
            zones_df.select(col("locationid").alias(field)), field, "left_anti"
        )
        violations[field, "ORPHAN_KEY"] = orphans_df
    for field, labels in CODE_DIMENSIONS.values():
        violations[field, "UNKNOWN_CODE"] = check_accepted_values(raw_df, field, labels)
    invalid_values_df = union_all(
        df.select(
            lit(field).alias("column_name"),
            col(field).alias("bad_value"),
            lit(rule).alias("rule"),
            "_source_file",
        )
        for (field, rule), df in violations.items()
    )
    return invalid_values_df.groupBy("column_name", "bad_value", "rule").agg(
        count("*").alias("row_count"),
        count_distinct("_source_file").alias("file_count"),
    )


def build_revenue_report(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Aggregate clean trip counts, revenue and tips by pickup month, borough pair and payment method."""
    for join_key, borough_col in (
        ("pulocationid", "pickup_borough"),
        ("dolocationid", "dropoff_borough"),
    ):
        trips_df = trips_df.join(
            zones_df.select(
                col("locationid").alias(join_key), col("borough").alias(borough_col)
            ),
            join_key,
            "left",
        )
    payment_description = when(
        col("payment_type").isNotNull(), describe_code("payment_type", PAYMENT_LABELS)
    )
    return trips_df.groupBy(
        trunc(to_date(PICKUP_TIME_COLUMN), "month").alias("month_start"),
        "pickup_borough",
        "dropoff_borough",
        payment_description.alias("payment_description"),
    ).agg(
        count("*").alias("trip_count"),
        *(
            F.sum(name).alias(name)
            for name in ("total_amount", "tip_amount", "trip_distance")
        ),
        avg("trip_duration_minutes").alias("mean_duration_minutes"),
    )


def build_demand_profile(
    trips_df: DataFrame, zones_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` busiest known pickup zones per period of the day, for weekdays and weekends."""
    slot_cols = ["is_weekend", "period_of_day"]
    demand_df = trips_df.groupBy(
        is_weekend(PICKUP_TIME_COLUMN).alias("is_weekend"),
        period_of_day(hour(PICKUP_TIME_COLUMN), DAY_PERIODS).alias("period_of_day"),
        col("pulocationid").alias("location_key"),
    ).agg(count("*").alias("trip_count"), avg("fare_amount").alias("mean_fare"))
    matched_df = demand_df.join(
        zones_df.withColumnRenamed("locationid", "location_key"), "location_key"
    )
    shares_df = matched_df.withColumn(
        "slot_percent",
        percent("trip_count", F.sum("trip_count").over(Window.partitionBy(*slot_cols))),
    )
    return top_per_group(
        shares_df,
        slot_cols,
        [desc("trip_count"), asc("location_key")],
        top_n,
        "zone_rank",
    ).select(
        *slot_cols,
        "zone_rank",
        "location_key",
        "borough",
        "zone_name",
        "trip_count",
        "slot_percent",
        "mean_fare",
    )


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
