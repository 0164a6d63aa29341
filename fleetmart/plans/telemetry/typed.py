"""The typed layer: one row per raw record, with strings parsed into numeric and date types.

No rows are dropped and no values are imputed. Invalid values become null and are reported by the
data tests.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    from_json,
    lit,
    to_date,
    transform,
    when,
    year,
)

from fleetmart.functions import parsing
from fleetmart.functions.keys import hash_key
from fleetmart.functions.nulls import any_null_mismatch
from fleetmart.operators.checks import (
    check_rules,
    count_failures,
    count_key_failures,
    build_test_report,
)
from fleetmart.operators.merge import incremental_rows
from fleetmart.operators.sets import union_all
from fleetmart.schemas.telemetry import (
    COVERED_YEARS,
    FAILURE_FIELDS,
    MEASURE_TYPE,
    MEASURES,
    RECORD_KEY,
    RETAINED_ATTRIBUTES,
    get_measure_pairs,
)
from fleetmart.sources.relations import repartition_small_scan
from fleetmart.sources.store import DatePartitioning, TableStore

BY_SOURCE_MONTH = DatePartitioning("source_date")


def record_id() -> Column:
    """Return a deterministic record ID by hashing the record key."""
    return hash_key(*RECORD_KEY)


def data_year() -> Column:
    """Return the year from the source file name, regardless of the observation date."""
    return year("source_date")


def type_readings(
    raw: DataFrame, loaded_at: datetime, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse raw telemetry records. ``raw`` must have the source table name in ``bronze_source_relation``."""
    raw_values = expr("array(" + ", ".join(f"record.{name}" for name in measures) + ")")
    typed_df = _with_parsed_record(raw, ("disk_id", "ds", "model", *measures)).select(
        *_lineage_keys(),
        parsing.parse_whole_number(col("record.disk_id")).alias("disk_id"),
        parsing.parse_compact_date(col("record.ds")).alias("observation_date"),
        parsing.parse_code(col("record.model")).alias("model_code"),
        *_lineage_columns(loaded_at),
        transform(
            raw_values, lambda text: parsing.parse_decimal(text, MEASURE_TYPE)
        ).alias("values"),
    )
    measure_exprs = (
        f"values[{index}] AS {name}" for index, name in enumerate(measures)
    )
    return typed_df.selectExpr(*typed_df.columns[:-1], *measure_exprs).withColumn(
        "source_year", data_year()
    )


def type_failures(raw: DataFrame, loaded_at: datetime) -> DataFrame:
    """Parse raw failure labels. ``raw`` must have the source table name in ``bronze_source_relation``."""
    failure_at = parsing.parse_clock_time(col("record.failure_time"))
    return _with_parsed_record(raw, FAILURE_FIELDS).select(
        *_lineage_keys(),
        parsing.parse_whole_number(col("record.disk_id")).alias("disk_id"),
        parsing.parse_code(col("record.model")).alias("model_code"),
        failure_at.alias("failure_at"),
        to_date(failure_at).alias("failure_date"),
        *_lineage_columns(loaded_at),
    )


def reading_rules() -> dict[str, Column]:
    """Return the violation conditions for typed readings, keyed by rule name."""
    observation_date = col("observation_date")
    return {
        **_completeness_rules(observation_date),
        "DATE_OUT_OF_RANGE": year(observation_date) != data_year(),
        "DATE_NOT_FILE_DATE": observation_date != col("source_date"),
        "UNPAIRED_MEASURE": any_null_mismatch(
            get_measure_pairs(RETAINED_ATTRIBUTES).values()
        ),
    }


def failure_rules() -> dict[str, Column]:
    """Return the violation conditions for typed failure labels, keyed by rule name."""
    failure_at = col("failure_at")
    return {
        **_completeness_rules(failure_at),
        "DATE_OUT_OF_RANGE": ~year(failure_at).isin(*COVERED_YEARS),
    }


@dataclass(frozen=True)
class TypedTable:
    """Definition of a typed table: its conversion function, validation rules and partitioning."""

    name: str
    convert: Callable[[DataFrame, datetime], DataFrame]
    rules: Callable[[], dict[str, Column]]
    partition_by: tuple[str, ...] = ()
    periods: DatePartitioning | None = None


READINGS_TABLE = TypedTable(
    "typed_readings", type_readings, reading_rules, ("source_year",), BY_SOURCE_MONTH
)
FAILURES_TABLE = TypedTable("typed_failures", type_failures, failure_rules)


def load_typed(
    store: TableStore,
    table: TypedTable,
    raw_tables: Mapping[str, DataFrame],
    full_refresh: bool = False,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load a typed table from its raw tables (name -> DataFrame) and return it.

    Incremental loads only parse and upsert rows ingested after the table's high-water mark. Run a
    full refresh after changing the parsing logic.
    """
    raw_df = union_all(
        df.withColumn("bronze_source_relation", lit(name))
        for name, df in raw_tables.items()
    )
    is_incremental = table.name in store and not full_refresh
    if is_incremental:
        raw_df = incremental_rows(
            raw_df, "ingested_at", store.read(table.name), "bronze_ingested_at"
        )
    repartitioned_df = repartition_small_scan(
        raw_df, [table.periods.of_rows()] if table.periods else RECORD_KEY
    )
    typed_df = table.convert(repartitioned_df, loaded_at or datetime.now(UTC))
    if not is_incremental:
        return store.write(table.name, typed_df, table.partition_by, table.periods)
    # Upsert on the record key: its hash, silver_record_id, cannot be used for file skipping.
    store.commit({table.name: store.stage_upsert(table.name, typed_df, RECORD_KEY)})
    return store.read(table.name)


def build_typed_test_report(tables: Mapping[TypedTable, DataFrame]) -> DataFrame:
    """Run key tests on each table's record ID and count violations per rule."""
    counts = [
        count_key_failures(
            {table.name: df.select("silver_record_id") for table, df in tables.items()}
        )
    ]
    for table, df in tables.items():
        tests = {
            name.lower(): count_if(is_violated)
            for name, is_violated in table.rules().items()
        }
        counts.append(count_failures(table.name, df, tests))
    return build_test_report(counts)


def find_rule_violations(
    table: TypedTable, df: DataFrame, table_name: str
) -> DataFrame:
    """Return the record key and rule name of each violation, labelled with ``table_name``."""
    return check_rules(
        df, [lit(table_name).alias("table_name"), *RECORD_KEY], table.rules()
    )


def _with_parsed_record(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``raw_record`` into a ``record`` struct of strings, null if any part of the JSON is malformed."""
    schema = ", ".join(f"{name} string" for name in (*fields, "_damaged"))
    options = {"columnNameOfCorruptRecord": "_damaged", "allowSingleQuotes": "false"}
    parsed_df = raw.withColumn("record", from_json("raw_record", schema, options))
    return parsed_df.withColumn(
        "record", when(col("record._damaged").isNull(), col("record"))
    )


def _lineage_keys() -> list[Column]:
    return [
        record_id().alias("silver_record_id"),
        hash_key("source_file", "source_sha256").alias("source_file_row_hash_key"),
    ]


def _lineage_columns(loaded_at: datetime) -> list[Column | str]:
    return [
        *RECORD_KEY,
        "bronze_source_relation",
        "source_date",
        "source_sha256",
        col("ingested_at").alias("bronze_ingested_at"),
        lit(loaded_at).alias("silver_loaded_at"),
    ]


def _completeness_rules(event_time: Column) -> dict[str, Column]:
    return {
        "NULL_DISK_ID": col("disk_id").isNull(),
        "NULL_MODEL_CODE": col("model_code").isNull(),
        "NULL_DATE": event_time.isNull(),
    }
