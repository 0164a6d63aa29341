"""The telemetry star schema: drive and date dimensions, with daily and failure fact tables.

Each fact table is built for all models and for the cohort. Surrogate keys are hashes of business
keys, so the facts are plain projections and no measure is ever shuffled; data tests verify
referential integrity. The daily fact tables are partitioned by month.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    split,
    to_date,
    unix_date,
    when,
)

from fleetmart.functions.keys import date_key, hash_key
from fleetmart.functions.nulls import all_not_null, any_not_null, any_null_mismatch
from fleetmart.operators import checks
from fleetmart.operators.checks import count_violations, build_test_report
from fleetmart.operators.dimensions import date_spine, entity_dimension
from fleetmart.operators.merge import semi_join, key_range_filter
from fleetmart.operators.sets import union_all
from fleetmart.plans.telemetry.clean import is_cohort
from fleetmart.plans.telemetry.typed import record_id
from fleetmart.schemas.telemetry import (
    COHORT_ATTRIBUTES,
    COHORT_MEASURES,
    DRIVE_KEY_COLUMNS,
    DRIVE_DAY_KEY_COLUMNS,
    RETAINED_ATTRIBUTES,
    RETAINED_MEASURES,
    get_measure_columns,
    get_measure_pairs,
)
from fleetmart.session import run_concurrently
from fleetmart.sources.store import DatePartitioning, Snapshot, TableStore

DRIVE_DIM = "dim_ssd"
DATE_DIM = "dim_date"
DAILY_FACT = "fct_smart_daily_all"
COHORT_DAILY_FACT = "fct_smart_daily_mc1"
EVENT_FACT = "fct_failure_event_all"
COHORT_EVENT_FACT = "fct_failure_event_mc1"
BY_MONTH = DatePartitioning("observation_date")

# Bucket dates into blocks of 2**4 = 16 days.
_BLOCK_BITS = 4
_KEY_TESTS = ("duplicate_drive_day", "orphan_key", "lost_rows")
_MEASURE_TESTS = ("no_measure", "unpaired_measure")
_FACT_TESTS = {
    DAILY_FACT: (*_KEY_TESTS, *_MEASURE_TESTS),
    COHORT_DAILY_FACT: (*_KEY_TESTS, *_MEASURE_TESTS, "other_model"),
    EVENT_FACT: _KEY_TESTS,
    COHORT_EVENT_FACT: (*_KEY_TESTS, "other_model"),
}


def drive_key() -> Column:
    """Return the drive's surrogate key. It is case-sensitive, so mc1 and MC1 are different drives."""
    return hash_key(*DRIVE_KEY_COLUMNS)


def with_failure_date(failures: DataFrame) -> DataFrame:
    return failures.withColumn("failure_date", to_date("failure_at"))


def drive_dimension(clean: DataFrame, failures: DataFrame) -> DataFrame:
    """Build the drive dimension from every drive with a reading or a failure."""
    return entity_dimension([clean, failures], DRIVE_KEY_COLUMNS, "ssd_key")


def build_date_dimension(clean: DataFrame, failures: DataFrame) -> DataFrame:
    """Build a continuous date dimension that spans all readings and failures."""
    return date_spine(
        [
            clean.select("observation_date"),
            with_failure_date(failures).select("failure_date"),
        ]
    )


def build_daily_fact(
    clean: DataFrame, measure_columns: Sequence[str] = RETAINED_MEASURES
) -> DataFrame:
    """Build one fact row per reading with a non-null drive key and date. Duplicate drive-days share a key."""
    keyed_df = (
        clean.filter(all_not_null(DRIVE_DAY_KEY_COLUMNS))
        .withColumn("ssd_key", drive_key())
        .withColumns(
            {
                "smart_daily_key": hash_key("ssd_key", "observation_date"),
                "observation_date_key": date_key("observation_date"),
            }
        )
    )
    return keyed_df.selectExpr(
        "smart_daily_key",
        "ssd_key",
        "observation_date_key",
        "observation_date",
        *measure_columns,
    )


def build_event_fact(failures: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Build one additive fact row per failure with a non-null drive key and timestamp."""
    keyed_df = (
        with_failure_date(failures)
        .filter(all_not_null([*DRIVE_KEY_COLUMNS, "failure_at"]))
        .withColumn("ssd_key", drive_key())
    )
    return keyed_df.select(
        hash_key("ssd_key", record_id()).alias("failure_event_key"),
        "ssd_key",
        date_key("failure_date").alias("failure_date_key"),
        "failure_date",
        "failure_at",
        lit(1).alias("failure_count"),
        *extra_columns,
    )


def summarise_drives(clean: DataFrame, failures: DataFrame) -> DataFrame:
    """Return each drive's ``readings`` and ``failures`` counts and its ``first`` and ``last`` dates.

    Once materialised, this single scan of the key columns supplies both dimensions and the tests' expected counts.
    """
    combined_df = clean.select(
        *DRIVE_KEY_COLUMNS,
        col("observation_date").alias("day"),
        lit(True).alias("is_reading"),
    ).union(failures.select(*DRIVE_KEY_COLUMNS, to_date("failure_at"), lit(False)))
    return combined_df.groupBy(*DRIVE_KEY_COLUMNS).agg(
        count_if("is_reading").alias("readings"),
        count_if(~col("is_reading")).alias("failures"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )


def build_dimensions(summary: DataFrame) -> dict[str, DataFrame]:
    """Build the drive and date dimensions, keyed by table name, from the output of ``summarise_drives``."""
    return {
        DRIVE_DIM: summary.select(drive_key().alias("ssd_key"), *DRIVE_KEY_COLUMNS),
        DATE_DIM: date_spine([summary.select(explode(array("first", "last")))]),
    }


def build_star_tables(
    clean: DataFrame, failures: DataFrame, summary: DataFrame
) -> dict[str, DataFrame]:
    """Build the six star schema tables, keyed by name. ``summary`` is ``summarise_drives(clean, failures)``."""
    return {
        DAILY_FACT: build_daily_fact(clean),
        COHORT_DAILY_FACT: build_daily_fact(clean.filter(is_cohort()), COHORT_MEASURES),
        **build_dimensions(summary),
        EVENT_FACT: build_event_fact(failures),
        COHORT_EVENT_FACT: build_event_fact(failures.filter(is_cohort())),
    }


def stage_star(
    store: TableStore,
    clean: DataFrame,
    failures: DataFrame,
    summary: DataFrame,
    days: DataFrame | None = None,
) -> dict[str, Snapshot]:
    """Stage the six tables. If ``days`` is given, the daily facts are rebuilt only for those observation dates."""
    if days is None:
        return store.stage_all(
            build_star_tables(clean, failures, summary),
            {DAILY_FACT: BY_MONTH, COHORT_DAILY_FACT: BY_MONTH},
        )
    range_filter = key_range_filter(days, days.columns)
    affected_readings = (
        clean.limit(0)
        if range_filter is None
        else semi_join(clean.filter(range_filter), days, days.columns)
    )
    write_tasks = {
        name: (
            partial(store.stage_upsert, name, df, days.columns, days)
            if name in (DAILY_FACT, COHORT_DAILY_FACT)
            else partial(store.stage, name, df)
        )
        for name, df in build_star_tables(affected_readings, failures, summary).items()
    }
    return dict(zip(write_tasks, run_concurrently(store.spark, *write_tasks.values())))


def read_star(store: TableStore, undecoded: bool = False) -> dict[str, DataFrame]:
    """Read the six tables, keyed by name. ``undecoded`` speeds up the data tests, which need no measure values."""
    reader = store.read_undecoded if undecoded else store.read
    return {
        name: reader(name)
        for name in (
            DAILY_FACT,
            COHORT_DAILY_FACT,
            DRIVE_DIM,
            DATE_DIM,
            EVENT_FACT,
            COHORT_EVENT_FACT,
        )
    }


def build_star_test_report(
    tables: dict[str, DataFrame], summary: DataFrame
) -> DataFrame:
    """Run the grain, key, row count and measure tests. Multiple failures per drive-day are only a warning."""
    expected_counts = _compute_expected_row_counts(summary)
    violation_counts = _count_violations_per_drive(tables).unionByName(
        expected_counts, allowMissingColumns=True
    )
    totals = (
        violation_counts.groupBy("table_name")
        .agg(
            *(
                coalesce(F.sum(test), lit(0)).alias(test)
                for test in _FACT_TESTS[COHORT_DAILY_FACT]
            )
        )
        .unpivot("table_name", None, "test", "failures")
    )
    applicable_tests = [
        f"{table}.{test}" for table, tests in _FACT_TESTS.items() for test in tests
    ]
    return build_test_report(
        [
            totals.filter(concat_ws(".", "table_name", "test").isin(applicable_tests)),
            count_violations(
                DRIVE_DIM,
                "null_key",
                checks.check_not_null(tables[DRIVE_DIM], ["ssd_key"]),
            ),
            count_violations(
                DATE_DIM,
                "date_gap",
                checks.check_continuous_dates(tables[DATE_DIM], "full_date"),
            ),
        ],
        warnings=[
            (EVENT_FACT, "duplicate_drive_day"),
            (COHORT_EVENT_FACT, "duplicate_drive_day"),
        ],
    )


def star_key_test_report(tables: dict[str, DataFrame], summary: DataFrame) -> DataFrame:
    """Test that keys are non-null and unique, every source drive is in the dimension, and ``failure_count`` is 1.

    Returns one row per ``table_name``, ``test`` and ``subject``. Each table's column tests share one scan.
    """

    def run_column_tests(
        table: str, key: str, *required_columns: str, **violation_exprs: Column
    ) -> DataFrame:
        violation_exprs = {
            f"not_null {name}": isnull(name) for name in required_columns
        } | {f"accepted_values {name}": expr for name, expr in violation_exprs.items()}
        counts_by_key = (
            tables[table]
            .groupBy(key)
            .agg(
                count("*").alias("rows"),
                *(count_if(expr).alias(test) for test, expr in violation_exprs.items()),
            )
        )
        duplicate_key_count = count_if(isnotnull(key) & (col("rows") > 1))
        tests = {f"unique {key}": duplicate_key_count} | {
            test: F.sum(test) for test in violation_exprs
        }
        return checks.count_failures(table, counts_by_key, tests)

    unmatched_drives = summary.dropna(subset=DRIVE_KEY_COLUMNS).join(
        tables[DRIVE_DIM], list(DRIVE_KEY_COLUMNS), "left_anti"
    )
    coverage_tests = {
        f"covers_source {source}": count_if(col(source) > 0)
        for source in ("readings", "failures")
    }
    daily_columns = (
        "smart_daily_key",
        "ssd_key",
        "observation_date_key",
        "observation_date",
    )
    event_columns = ("failure_event_key", "ssd_key", "failure_date_key", "failure_date")
    has_invalid_count = col("failure_count") != 1
    report = build_test_report(
        [
            *(
                run_column_tests(DATE_DIM, key, key)
                for key in ("date_key", "full_date")
            ),
            run_column_tests(DRIVE_DIM, "ssd_key", *DRIVE_KEY_COLUMNS),
            count_violations(
                DRIVE_DIM,
                "unique_combination drive",
                checks.check_unique(tables[DRIVE_DIM], DRIVE_KEY_COLUMNS),
            ),
            checks.count_failures(DRIVE_DIM, unmatched_drives, coverage_tests),
            *(
                run_column_tests(fact, daily_columns[0], *daily_columns)
                for fact in (DAILY_FACT, COHORT_DAILY_FACT)
            ),
            *(
                run_column_tests(
                    fact,
                    event_columns[0],
                    *event_columns,
                    failure_count=has_invalid_count,
                )
                for fact in (EVENT_FACT, COHORT_EVENT_FACT)
            ),
        ]
    )
    test, subject = (split("test", " ")[index] for index in (0, 1))
    return report.select(
        "table_name", test.alias("test"), subject.alias("subject"), "failures", "status"
    )


def find_dimension_violations(
    fact: DataFrame, drive_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Count each drive's fact rows with orphaned or mismatched dimension keys, e.g. after a missed rebuild.

    ``fact`` must have the drive key columns, ``observation_date_key`` and ``observation_date``. Rows are
    aggregated per drive before joining the drive dimension, so a skewed drive key is looked up once.
    """
    date_lookup = date_dim.select(
        col("date_key").alias("observation_date_key"), "full_date"
    )
    fact_date = col("observation_date")
    dimension_date = col("full_date")
    drive_stats = (
        fact.join(date_lookup, "observation_date_key", "left")
        .groupBy(*DRIVE_KEY_COLUMNS, (fact_date == dimension_date).alias("date_agrees"))
        .agg(
            count("*").alias("rows"),
            F.min(fact_date).alias("first"),
            F.max(fact_date).alias("last"),
        )
        .join(
            drive_dim.select(*DRIVE_KEY_COLUMNS, lit(True).alias("known")),
            list(DRIVE_KEY_COLUMNS),
            "left",
        )
    )
    rules = {
        "ORPHAN_DRIVE": col("known").isNull(),
        "ORPHAN_DATE_KEY": col("date_agrees").isNull(),
        "DATE_MISMATCH": ~col("date_agrees"),
    }
    violations = checks.check_rules(
        drive_stats, [*DRIVE_KEY_COLUMNS, "rows", "first", "last"], rules
    )
    return violations.groupBy(col("rule").alias("violation"), *DRIVE_KEY_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def _count_violations_per_drive(tables: dict[str, DataFrame]) -> DataFrame:
    """Count test violations per fact table and drive. ``lost_rows`` is the negated row count, to offset the expected count.

    Each fact table is scanned once and aggregated to one row per drive before joining the drive dimension.
    Each block of a drive's days is shuffled as one row of per-day counts, so its long key is sent once per block.
    """
    facts = union_all(
        [
            _select_fact_test_columns(
                tables, DAILY_FACT, "observation_date", RETAINED_ATTRIBUTES
            ),
            _select_fact_test_columns(
                tables, COHORT_DAILY_FACT, "observation_date", COHORT_ATTRIBUTES
            ),
            _select_fact_test_columns(tables, EVENT_FACT, "failure_date"),
            _select_fact_test_columns(tables, COHORT_EVENT_FACT, "failure_date"),
        ]
    )
    date_lookup = (
        tables[DATE_DIM].select("date_key", lit(True).alias("dated")).distinct()
    )
    drive_lookup = (
        tables[DRIVE_DIM]
        .groupBy("ssd_key")
        .agg(bool_and(is_cohort().eqNullSafe(True)).alias("in_cohort"))
    )
    flags = ("dated", *_MEASURE_TESTS)
    row_count = col("rows")
    epoch_day = unix_date("day")
    block_offset = coalesce(pmod(epoch_day, lit(1 << _BLOCK_BITS)), lit(0))
    duplicate_day_count = sum(
        (count_if(block_offset == offset) > 1).cast("int")
        for offset in range(1 << _BLOCK_BITS)
    )
    drive_counts = (
        facts.join(date_lookup, "date_key", "left")
        .groupBy("table_name", "ssd_key", shiftright(epoch_day, _BLOCK_BITS))
        .agg(
            duplicate_day_count.alias("repeats"),
            count("*").alias("rows"),
            *(count_if(flag).alias(flag) for flag in flags),
        )
        .groupBy("table_name", "ssd_key")
        .agg(*(F.sum(name).alias(name) for name in ("repeats", "rows", *flags)))
    )
    return drive_counts.join(drive_lookup, "ssd_key", "left").select(
        "table_name",
        col("repeats").alias("duplicate_drive_day"),
        when(col("in_cohort").isNull(), row_count)
        .otherwise(row_count - col("dated"))
        .alias("orphan_key"),
        (-row_count).alias("lost_rows"),
        *_MEASURE_TESTS,
        when(~col("in_cohort"), row_count).otherwise(0).alias("other_model"),
    )


def _select_fact_test_columns(
    tables: dict[str, DataFrame],
    table: str,
    date_column: str,
    attributes: Sequence[int] = (),
) -> DataFrame:
    return tables[table].select(
        lit(table).alias("table_name"),
        "ssd_key",
        col(f"{date_column}_key").alias("date_key"),
        col(date_column).alias("day"),
        (~any_not_null(get_measure_columns(attributes))).alias("no_measure"),
        any_null_mismatch(get_measure_pairs(attributes).values()).alias(
            "unpaired_measure"
        ),
    )


def _compute_expected_row_counts(summary: DataFrame) -> DataFrame:
    """Compute each fact table's expected row count, for reconciliation against its actual count."""
    totals = summary.agg(
        F.sum("readings").alias(DAILY_FACT),
        F.sum(when(is_cohort(), col("readings"))).alias(COHORT_DAILY_FACT),
        F.sum("failures").alias(EVENT_FACT),
        F.sum(when(is_cohort(), col("failures"))).alias(COHORT_EVENT_FACT),
    )
    return totals.unpivot([], None, "table_name", "lost_rows")
