"""Query plans for the feature table: cohort days with their labels and rolling features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from fleetmart.errors import ValidationError
from fleetmart.functions.dates import in_date_range
from fleetmart.functions.numeric import decimal_difference
from fleetmart.operators.columnwise import unpivot
from fleetmart.operators.labels import horizon_labels
from fleetmart.operators.statistics import exact_summaries
from fleetmart.operators.wide_windows import (
    summarise_rolling_features,
    wide_rolling_features,
)
from fleetmart.operators.windows import feature_family, rolling_features
from fleetmart.plans.features.spec import IDENTITY_COLUMNS, FeatureSpec
from fleetmart.session import get_shuffle_partitions
from fleetmart.sources.workspace import materialize

_TIME_SERIES_KEY = ("ssd_key", "observation_date")
_DAYS_PER_TASK = 400_000
# About 650 MB of rows, which a task can sort by month without spilling.
_SORTED_CELLS_PER_TASK = 68_000_000


@dataclass(frozen=True)
class BuildScope:
    """The date range and drive limit of a trial build. Unbounded by default."""

    start: date | None = None
    end: date | None = None
    drive_limit: int | None = None

    @property
    def bounded(self) -> bool:
        return self != BuildScope()

    def check(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValidationError(
                f"The range starts on {self.start}, after its end on {self.end}"
            )
        if self.drive_limit is not None and self.drive_limit < 1:
            raise ValidationError("The drive limit must be at least 1")

    def output_dates(self) -> Column:
        """Return a predicate for the dates included in the output."""
        return in_date_range("observation_date", self.start, self.end)

    def context_range(self, spec: FeatureSpec) -> tuple[date | None, date | None]:
        """Return the input date range: the output range extended by the lookback and the label horizon."""
        lookback = timedelta(spec.lookback)
        horizon = timedelta(spec.horizon)
        context_start = self.start and max(self.start, date.min + lookback) - lookback
        return context_start, self.end and min(self.end, date.max - horizon) + horizon

    def context_dates(self, spec: FeatureSpec) -> Column:
        return in_date_range("observation_date", *self.context_range(spec))

    def drives(self, drive_days: DataFrame) -> DataFrame:
        """Return the keys of drives in the output range. A drive limit keeps the lowest keys, which are hashes."""
        drive_keys = drive_days.filter(self.output_dates()).select("ssd_key").distinct()
        return (
            drive_keys
            if self.drive_limit is None
            else drive_keys.orderBy("ssd_key").limit(self.drive_limit)
        )


def add_label_columns(
    drive_days: DataFrame, failures: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Add the five label columns to cohort days. ``failures`` is a failure fact table."""
    return horizon_labels(
        drive_days, failures, ["ssd_key"], "observation_date", spec.horizon
    )


def build_feature_table(
    drive_days: DataFrame, failures: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Build the feature table with native Spark window functions, shuffling the cohort days once.

    Columns that the caller does not select are pruned and never computed.
    """
    labelled = add_label_columns(
        drive_days.repartition(
            get_shuffle_partitions(drive_days.sparkSession), "ssd_key"
        ),
        failures,
        spec,
    )
    features = rolling_features(
        labelled, ["ssd_key"], "observation_date", spec.measures(), spec.windows
    )
    return features.selectExpr(*spec.columns())


def build_wide_feature_table(
    drive_days: DataFrame,
    failures: DataFrame,
    spec: FeatureSpec,
    num_partitions: int,
    scope: BuildScope = BuildScope(),
    date_partitioned: bool = False,
) -> DataFrame:
    """Build the feature table column by column for a full-width write, filtered to the scope's dates.

    If ``date_partitioned``, the narrow input is repartitioned by quarter so that each task writes a few large files.
    """
    packed = drive_days.selectExpr(
        *IDENTITY_COLUMNS, f"struct({', '.join(spec.measures())}) AS measures"
    )
    labelled = add_label_columns(
        packed.repartition(num_partitions, "ssd_key"), failures, spec
    )
    return wide_rolling_features(
        labelled,
        *_TIME_SERIES_KEY,
        "measures",
        spec.windows,
        spec.columns(),
        scope.output_dates(),
        num_partitions,
        by_quarter=date_partitioned,
    )


@dataclass(frozen=True)
class ComputedFeatures:
    """An on-demand view of ``build_wide_feature_table`` for callers that need only some columns or a summary.

    Recomputing a feature is much cheaper than writing it and reading it back.
    """

    days: DataFrame
    failures: DataFrame
    spec: FeatureSpec
    tasks: int

    def select(self, *columns: str) -> DataFrame:
        """Compute the given columns for every row, shuffling only the measures they depend on."""
        windows = self.spec.windows
        measures = [
            name
            for name in self.spec.measures()
            if {*feature_family(name, windows)} & {*columns}
        ]
        keys = [
            name for name in IDENTITY_COLUMNS if name in (*_TIME_SERIES_KEY, *columns)
        ]
        if not measures:
            return self._labelled(*keys).select(*columns)
        labelled = self._labelled(*keys, struct(*measures).alias("measures"))
        return wide_rolling_features(
            labelled,
            *_TIME_SERIES_KEY,
            "measures",
            windows,
            columns,
            lit(True),
            self.tasks,
        )

    def summarise(
        self,
        end_date: date,
        row_filter: Column,
        summarise_batch: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``summarise_batch`` to each batch of rows matching ``row_filter`` on or before ``end_date``.

        Each batch contains the rows' dates, features and labels.
        """
        # Labels depend on later dates, but features do not, so later rows need no measures.
        in_range = col("observation_date") <= end_date
        measures = when(in_range, struct(*self.spec.measures())).alias("measures")
        labelled = self._labelled(*_TIME_SERIES_KEY, measures).filter(in_range)
        windows = self.spec.windows
        return summarise_rolling_features(
            labelled,
            *_TIME_SERIES_KEY,
            "measures",
            windows,
            row_filter,
            self.tasks,
            summarise_batch,
            schema,
        )

    def _labelled(self, *columns: Column | str) -> DataFrame:
        return add_label_columns(
            self.days.select(*columns).repartition(self.tasks, "ssd_key"),
            self.failures,
            self.spec,
        )


def estimate_feature_partitions(
    spark: SparkSession, num_drive_days: int, sorted_row_width: int = 0
) -> int:
    """Estimate the partition count for a feature build.

    Adaptive query execution would size partitions for the narrow input rather than the wide output.
    ``sorted_row_width`` is the number of output columns if the tasks also sort and write the rows by month.
    """
    sort_partitions = -(-num_drive_days * sorted_row_width // _SORTED_CELLS_PER_TASK)
    return max(
        spark.sparkContext.defaultParallelism,
        -(-num_drive_days // _DAYS_PER_TASK),
        sort_partitions,
    )


def window_count_control_total(spec: FeatureSpec) -> Column:
    """Sum a row's window counts across all feature families as a control total."""
    count_columns = ", ".join(name for name in spec.features() if "_count_" in name)
    return expr(
        f"aggregate(array({count_columns}), 0L, (total, count) -> total + count) AS count_total"
    )


def compute_label_distribution(labelled: DataFrame) -> DataFrame:
    """Count rows and distinct drives per observation year and label status."""
    return labelled.groupBy(
        year("observation_date").alias("observation_year"), "label_status"
    ).agg(count("*").alias("row_count"), count_distinct("ssd_key").alias("drive_count"))


def compute_failure_trajectories(
    labelled: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compare each measure's mean and median, per day before the first failure, with a baseline.

    The baseline is the NEGATIVE days of drives that never fail. ``standardized_difference`` is
    expressed in baseline standard deviations.
    """
    days_to_failure = col("days_to_failure")
    eligible_days = labelled.filter(
        (days_to_failure >= 0)
        | (days_to_failure.isNull() & (col("label_status") == "NEGATIVE"))
    )
    group_keys = ["variable", "days_to_failure"]
    summaries = materialize(
        exact_summaries(unpivot(eligible_days, group_keys[1:], measures), group_keys)
    )
    baselines = summaries.filter(days_to_failure.isNull()).select(
        "variable", struct("*").alias("baseline")
    )
    mean_difference = decimal_difference("minimum", "baseline.minimum") + (
        col("above_minimum") - col("baseline.above_minimum")
    )
    # There is only one baseline row per measure, so it is safe to broadcast.
    return (
        summaries.filter(days_to_failure.isNotNull())
        .join(broadcast(baselines), "variable", "left")
        .select(
            *group_keys,
            col("count").alias("value_count"),
            (col("minimum") + col("above_minimum")).alias("mean"),
            "median",
            coalesce("baseline.count", lit(0)).alias("baseline_count"),
            (col("baseline.minimum") + col("baseline.above_minimum")).alias(
                "baseline_mean"
            ),
            col("baseline.median").alias("baseline_median"),
            try_divide(mean_difference, "baseline.deviation").alias(
                "standardized_difference"
            ),
        )
    )
