"""The clean layer: readings with unpopulated attributes dropped, and the prediction cohort.

Readings whose retained measures are all null are quarantined. All others pass through unchanged:
null ids, duplicate drive-days and partial nulls are handled by downstream layers.

Each all-years table is partitioned by data year and organised by month. Each year's partition is also
exposed as its own table (``clean_2018``, ``quarantine_2018``, ``mc1_2018``), so no row is stored twice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fleetmart.functions.nulls import any_not_null
from fleetmart.operators.checks import build_test_report, require_absent
from fleetmart.operators.cleaning import (
    in_cohort,
    drop_empty_rows,
    quarantine_empty_rows,
    with_wide_column,
)
from fleetmart.operators.sets import content_checksums, reconcile
from fleetmart.plans.telemetry.typed import BY_SOURCE_MONTH, data_year, record_id
from fleetmart.schemas.telemetry import (
    COHORT_MEASURES,
    COHORT_MODEL,
    MEASURES,
    RECORD_KEY,
    RETAINED_MEASURES,
)
from fleetmart.session import run_concurrently, use_small_parquet_batches
from fleetmart.sources.relations import create_small_dataframe
from fleetmart.sources.store import Snapshot, TableStore

CLEAN = "clean_all_years"
QUARANTINE = "quarantine"
COHORT_TABLE = "mc1_all_years"
NO_MEASURES_REASON = "ALL_SMART_ATTRIBUTES_NULL"


def is_cohort() -> Column:
    """Return a predicate that matches the cohort model, case-insensitively."""
    return in_cohort("model_code", COHORT_MODEL)


def prune_attributes(readings: DataFrame, measures_to_keep: Sequence[str]) -> DataFrame:
    """Drop measures not in ``measures_to_keep``, and add the record id and data year columns if missing."""
    derived_columns = {"silver_record_id": record_id(), "source_year": data_year()}
    pruned = readings.selectExpr(
        *(
            name
            for name in readings.columns
            if name in measures_to_keep or name not in MEASURES
        )
    )
    return pruned.withColumns(
        {
            name: column
            for name, column in derived_columns.items()
            if name not in readings.columns
        }
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Return readings with at least one non-null retained measure, keeping only the retained measures."""
    return prune_attributes(
        drop_empty_rows(readings, RETAINED_MEASURES), RETAINED_MEASURES
    )


def select_cohort(clean: DataFrame) -> DataFrame:
    """Filter clean readings to the cohort, keeping only the measures that its model reports."""
    return prune_attributes(clean.filter(is_cohort()), COHORT_MEASURES)


def stage_clean_and_quarantine(
    store: TableStore, readings: DataFrame
) -> dict[str, Snapshot]:
    """Stage each reading for the clean or the quarantine table in a single pass."""
    pruned = prune_attributes(readings, RETAINED_MEASURES)
    audit_reason = when(col("destination") != CLEAN, NO_MEASURES_REASON)
    routed = with_wide_column(pruned, "destination", _destination_table()).withColumn(
        "audit_reason", audit_reason
    )
    staged = store.stage(
        "routed_readings", routed, ["destination", "source_year"], BY_SOURCE_MONTH
    )
    snapshots = store.split(staged)
    empty_snapshot = replace(staged, partition_by=["source_year"], folders=[])
    return {
        CLEAN: snapshots.get(CLEAN, empty_snapshot).select(pruned.columns),
        QUARANTINE: snapshots.get(QUARANTINE, empty_snapshot).select(
            [*pruned.columns, "audit_reason"]
        ),
    }


def stage_cohort(store: TableStore, clean: DataFrame) -> dict[str, Snapshot]:
    """Stage the cohort table from clean readings."""
    return {
        COHORT_TABLE: store.stage(
            COHORT_TABLE, select_cohort(clean), ["source_year"], BY_SOURCE_MONTH
        )
    }


def stage_changed_readings(
    store: TableStore, readings: DataFrame
) -> dict[str, Snapshot]:
    """Stage upserts for new and corrected readings, removing previous versions from any table that held them."""
    quarantined = quarantine_empty_rows(
        prune_attributes(readings, RETAINED_MEASURES),
        RETAINED_MEASURES,
        NO_MEASURES_REASON,
    )
    tables = {
        CLEAN: clean_readings(readings),
        QUARANTINE: quarantined,
        COHORT_TABLE: select_cohort(clean_readings(readings)),
    }
    upserts = (
        partial(store.stage_upsert, name, df, RECORD_KEY, readings)
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(store.spark, *upserts)))


def with_yearly_tables(
    store: TableStore, tables: Mapping[str, Snapshot]
) -> dict[str, Snapshot | None]:
    """Return the changes to commit for all-years tables and their yearly tables, dropping years that are now empty."""
    changes: dict[str, Snapshot | None] = dict(tables)
    for table, snapshot in tables.items():
        changes |= dict.fromkeys(
            list_yearly_tables(store, table)
        ) | _split_snapshot_by_year(store, table, snapshot)
    return changes


def build_clean(store: TableStore, readings: DataFrame) -> None:
    """Rebuild the clean and quarantine tables from typed readings."""
    store.commit(with_yearly_tables(store, stage_clean_and_quarantine(store, readings)))


def build_and_test_clean(
    store: TableStore, readings: DataFrame, undecoded: DataFrame | None = None
) -> DataFrame:
    """Run ``build_clean`` and return its ``clean_test_report``, computing source checksums concurrently with the write."""

    def try_collect_source_totals() -> list[Row] | None:
        try:
            return _collect_source_totals(_build_routed_source(undecoded or readings))
        except Py4JJavaError as error:
            # A Parquet file may store a measure as a low-precision decimal, which cannot be read as bytes.
            if undecoded and "PARQUET_COLUMN_DATA_TYPE_MISMATCH" in str(error):
                return None
            raise

    with use_small_parquet_batches(store.spark):
        source_totals, _ = run_concurrently(
            store.spark,
            try_collect_source_totals,
            partial(build_clean, store, readings),
        )
    return _test_routing(
        store, readings, None if source_totals is None else undecoded, source_totals
    )


def build_cohort(store: TableStore, clean: DataFrame) -> None:
    """Rebuild the cohort tables from clean readings."""
    store.commit(with_yearly_tables(store, stage_cohort(store, clean)))


def list_yearly_tables(store: TableStore, table: str) -> list[str]:
    """Return the sorted names of the yearly tables for an all-years table."""
    return sorted(
        name
        for name in store.tables()
        if re.fullmatch(rf"{_get_base_table_name(table)}_\d+", name)
    )


def clean_test_report(
    store: TableStore, readings: DataFrame, undecoded: DataFrame | None = None
) -> DataFrame:
    """Verify per year that routing did not lose or modify any rows, and that each row is in the correct table.

    If the same readings are supplied as ``undecoded``, measures are compared as stored bytes, and are
    compared numerically only if the bytes differ.
    """
    return _test_routing(store, readings, undecoded)


def cohort_test_report(
    store: TableStore, clean: DataFrame, undecoded: DataFrame | None = None
) -> DataFrame:
    """Verify per year that the cohort table contains the cohort's clean readings and no other models or measures.

    See ``clean_test_report`` for how ``undecoded`` is used.
    """
    misplaced = {COHORT_TABLE: ("other_model", ~is_cohort().eqNullSafe(True))}
    return _reconcile_with_source(
        store,
        _build_cohort_source(clean),
        misplaced,
        undecoded and _build_cohort_source(undecoded),
    )


def _build_cohort_source(clean: DataFrame) -> DataFrame:
    return select_cohort(clean).withColumn("destination", lit(COHORT_TABLE))


def _destination_table() -> Column:
    return when(any_not_null(RETAINED_MEASURES), CLEAN).otherwise(QUARANTINE)


def _build_routed_source(readings: DataFrame) -> DataFrame:
    return prune_attributes(readings, RETAINED_MEASURES).withColumn(
        "destination", _destination_table()
    )


def _collect_source_totals(source: DataFrame) -> list[Row]:
    # The destination depends on every measure, so grouping by it would defeat column pruning in each scan.
    return content_checksums(
        source, ["source_year"], source.columns, RECORD_KEY
    ).collect()


def _sum_totals_by_year(totals: Iterable[Row]) -> Counter:
    """Sum content checksum metrics, keyed by ``(year, metric)``."""
    sums = Counter()
    for row in totals:
        sums.update(
            {
                (row.source_year, metric): value
                for metric, value in row.content.asDict().items()
            }
        )
    return sums


def _test_routing(
    store: TableStore,
    readings: DataFrame,
    undecoded: DataFrame | None,
    source_totals: list[Row] | None = None,
) -> DataFrame:
    has_measure = any_not_null(RETAINED_MEASURES)
    misplaced = {
        CLEAN: ("no_measure", ~has_measure),
        QUARANTINE: ("has_measure", has_measure),
    }
    source = _build_routed_source(readings)
    return _reconcile_with_source(
        store,
        source,
        misplaced,
        undecoded and _build_routed_source(undecoded),
        source_totals,
    )


def _get_base_table_name(table: str) -> str:
    return table.removesuffix("_all_years")


def _split_snapshot_by_year(
    store: TableStore, table: str, snapshot: Snapshot
) -> dict[str, Snapshot]:
    return {
        f"{_get_base_table_name(table)}_{year}": partition
        for year, partition in store.split(snapshot).items()
    }


def _reconcile_with_source(
    store: TableStore,
    source: DataFrame,
    misplaced: Mapping[str, tuple[str, Column]],
    undecoded: DataFrame | None = None,
    source_totals: list[Row] | None = None,
) -> DataFrame:
    """Reconcile each table and its yearly tables with the source rows for that ``destination`` and year.

    The source and each table are read once to compute yearly checksums that include each row's destination. Yearly
    tables that exactly match the table's partitions reuse its checksums. A row-level diff runs only on a mismatch.
    """
    columns = source.columns
    snapshots = store.tables()
    read_table = store.read_undecoded if undecoded else store.read
    checksum_tasks = [
        lambda: source_totals or _collect_source_totals(undecoded or source)
    ]
    for table, (_, condition) in misplaced.items():
        table_df = read_table(table).withColumn("destination", lit(table))
        require_absent(table_df, set(MEASURES) - set(columns), table)
        checksum_tasks.append(
            content_checksums(
                table_df, ["source_year"], columns, RECORD_KEY, misplaced=condition
            ).collect
        )
    with use_small_parquet_batches(store.spark):
        expected_totals, *actual_totals = run_concurrently(store.spark, *checksum_tasks)
    checksums_match = _sum_totals_by_year(expected_totals) == _sum_totals_by_year(
        chain(*actual_totals)
    )

    results = []
    for (table, (test_name, _)), yearly_totals in zip(misplaced.items(), actual_totals):
        yearly_snapshots = {
            name: snapshots[name] for name in list_yearly_tables(store, table)
        }
        comparisons = {
            "outputs": (checksums_match, [table]),
            "years": (
                checksums_match
                and yearly_snapshots
                == _split_snapshot_by_year(store, table, snapshots[table]),
                yearly_snapshots,
            ),
        }
        for scope, (matches_source, table_names) in comparisons.items():
            diff_counts = (
                {}
                if matches_source
                else _count_differences(
                    store, source.filter(col("destination") == table), table_names
                )
            )
            results.append(
                (table, f"missing_from_{scope}", diff_counts.get("MISSING", 0))
            )
            results.append(
                (table, f"unexpected_in_{scope}", diff_counts.get("UNEXPECTED", 0))
            )
        results.append((table, test_name, sum(row.misplaced for row in yearly_totals)))
    return build_test_report(
        [
            create_small_dataframe(
                store.spark, results, "table_name string, test string, failures bigint"
            )
        ]
    )


def _count_differences(
    store: TableStore, source: DataFrame, tables: Sequence[str]
) -> dict[str, int]:
    def read_with_source_year(name: str) -> DataFrame:
        suffix = name.rpartition("_")[2]
        return (
            store.read(name).withColumn("source_year", lit(int(suffix)))
            if suffix.isdigit()
            else store.read(name)
        )

    differences = reconcile(
        source.drop("destination"), map(read_with_source_year, tables), RECORD_KEY
    )
    return dict(differences.groupBy("difference").agg(F.sum("copies")).collect())
