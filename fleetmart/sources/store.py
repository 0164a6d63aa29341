"""A directory of tables with atomic multi-table commits.

Plain Parquet has no MERGE, a job cannot overwrite its own input, and an interrupted overwrite
leaves the table unreadable. Spark therefore always writes to a new directory, and a small JSON
manifest lists the directories that make up each table::

    <root>/<table>/write_id=<id>/[<partition>=<value>/][period=<first day>/]part-*.parquet
    <root>/_commits/<version>.json

Rows are invisible until they are committed, and one commit can cover several tables. Files are
never modified or deleted, so a DataFrame read earlier stays valid. Run one writer per store.

Large tables are partitioned by the day or month of a date column. Date filters then use partition
pruning, and an upsert rewrites only the affected partitions.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from functools import lru_cache, partial
from pathlib import PurePosixPath
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from fleetmart.errors import ValidationError
from fleetmart.functions.dates import in_date_range
from fleetmart.functions.keys import date_from_key
from fleetmart.functions.sql_text import quoted
from fleetmart.operators.file_places import (
    build_position_bitmaps,
    with_row_positions,
    exclude_row_positions,
)
from fleetmart.operators.merge import semi_join, anti_join, key_range_filter
from fleetmart.session import run_concurrently
from fleetmart.sources.folders import Folder
from fleetmart.sources.relations import get_undecoded_types
from fleetmart.sources.workspace import materialized, new_work_dir
from fleetmart.sources.writer_options import file_per_folder, parquet_options

_PARTITION_COLUMN = "period"
# The directory value that Spark uses for a null partition key.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Maximum position bitmaps to broadcast: about 80 MB in memory, marking replaced rows among at least 16 million.
_BROADCAST_MASKS = 250_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options needed to round-trip data through it."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
# On local disk Hadoop writes a checksum file per data file, doubling a date-partitioned table's high file count.
# Set per write, because the streaming state store needs the default. Other file systems are not affected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class DatePartitioning:
    """Daily or monthly partitioning on a date or timestamp column, or on a date key column if ``keyed``."""

    column: str
    unit: Literal["day", "month"] = "month"
    keyed: bool = False

    def days(self) -> Column:
        return (
            date_from_key(col(self.column))
            if self.keyed
            else col(self.column).cast("date")
        )

    def of_rows(self) -> Column:
        return self.days() if self.unit == "day" else trunc(self.days(), self.unit)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by date partition to avoid small files. Large partitions are split."""
        return (
            rows.select("*", self.of_rows().alias(_PARTITION_COLUMN))
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def of_day(self, day: date) -> date:
        return day if self.unit == "day" else day.replace(day=1)


@dataclass(frozen=True)
class Snapshot:
    """One version of a table, made up of the files in ``folders``."""

    columns: Mapping[str, str]
    partition_by: Sequence[str]
    folders: Sequence[str]
    periods: DatePartitioning | None = None

    def select(self, names: Sequence[str]) -> Snapshot:
        """Return a snapshot of the same files, projected to the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})


class TableStore:
    """The tables under one root directory. ``stage*`` methods write rows; ``commit`` makes them visible."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._format = file_format
        self._commit_lock = threading.Lock()
        self._known_commit = {"version": 0, "tables": {}, "batches": {}}
        self.root = self._folder.uri
        # Written directories are immutable, so cache loads to avoid repeating expensive file listings.
        self._load = lru_cache(32)(self._list_and_load)

    @classmethod
    def scratch(
        cls, spark: SparkSession, file_format: FileFormat = PARQUET
    ) -> TableStore:
        """Create an empty store in the cluster's shared checkpoint directory."""
        return cls(spark, new_work_dir(spark, "store"), file_format)

    def tables(self) -> dict[str, Snapshot]:
        """Return the committed snapshots by table name."""
        return {
            name: Snapshot(
                **entry
                | {"periods": entry["periods"] and DatePartitioning(**entry["periods"])}
            )
            for name, entry in self._last_commit()["tables"].items()
        }

    def snapshot(self, name: str) -> Snapshot:
        """Return the committed snapshot of a table."""
        if name not in self:
            raise ValidationError(f"{self.root} has no table {name}")
        return self.tables()[name]

    def __contains__(self, name: str) -> bool:
        return name in self._last_commit()["tables"]

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of a stream's last committed micro-batch, or -1 if there is none."""
        return self._last_commit()["batches"].get(stream_name, -1)

    def read(
        self, table: str | Snapshot, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read a committed table by name, or staged rows by snapshot.

        ``start`` and ``end`` are inclusive bounds on the date column that the table is partitioned by.
        """
        snapshot = self.snapshot(table) if isinstance(table, str) else table
        columns = {
            **snapshot.columns,
            **({_PARTITION_COLUMN: "date"} if snapshot.periods else {}),
        }
        df = self._load(
            tuple(snapshot.folders),
            ", ".join(f"{quoted(name)} {columns[name]}" for name in columns),
        )
        if start or end:
            if not snapshot.periods:
                raise ValidationError(
                    "Only a table that is laid out by date can be read for a range of days"
                )
            partition_filter = in_date_range(
                _PARTITION_COLUMN, start and snapshot.periods.of_day(start), end
            )
            df = df.filter(
                partition_filter & in_date_range(snapshot.periods.days(), start, end)
            )
        df = df.drop("write_id", *columns.keys() - snapshot.columns.keys())
        return (
            df
            if df.columns == list(snapshot.columns)
            else df.selectExpr(*map(quoted, snapshot.columns))
        )

    def read_undecoded(self, name: str) -> DataFrame:
        """Read a committed table with the types from ``get_undecoded_types``, for null and equality checks only."""
        snapshot = self.snapshot(name)
        if self._format.name == PARQUET.name:
            snapshot = replace(snapshot, columns=get_undecoded_types(snapshot.columns))
        return self.read(snapshot)

    def stage(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        periods: DatePartitioning | None = None,
    ) -> Snapshot:
        """Stage a full overwrite of a table. Rows are not shuffled, so they should be roughly ordered by date."""
        folder = _new_write_dir(name)
        columns = dict(rows.dtypes)
        partition_columns = list(partition_by)
        if periods:
            rows = rows.select("*", periods.of_rows().alias(_PARTITION_COLUMN))
            partition_columns = [*partition_columns, _PARTITION_COLUMN]
        writer = rows.write.format(self._format.name).options(
            **self._format.write_options
        )
        if periods:
            writer = writer.options(**_NO_CHECKSUM_OPTIONS)
        if self._format == PARQUET:
            writer = writer.options(**parquet_options(columns, dated=bool(periods)))
        with (
            file_per_folder(rows.sparkSession, len(columns))
            if partition_columns
            else nullcontext()
        ):
            writer.save(f"{self.root}/{folder}", partitionBy=partition_columns or None)
        return Snapshot(columns, list(partition_by), [folder], periods)

    def stage_append(
        self, name: str, rows: DataFrame, periods: DatePartitioning | None = None
    ) -> Snapshot:
        """Stage an append to a table. If the table does not exist yet, it is partitioned by ``periods``."""
        existing = self._compatible(name, dict(rows.dtypes))
        partitioning = (
            (existing.partition_by, existing.periods) if existing else ((), periods)
        )
        return self.appended(name, self.stage(name, rows, *partitioning))

    def appended(self, name: str, staged: Snapshot) -> Snapshot:
        """Return a table's snapshot extended with rows already staged with the same partitioning."""
        existing = self._compatible(name, staged.columns)
        return (
            staged
            if existing is None
            else replace(existing, folders=[*existing.folders, *staged.folders])
        )

    def stage_upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        into: Snapshot | None = None,
    ) -> Snapshot:
        """Stage an upsert: replace existing rows with matching keys and insert the rest.

        Only date partitions containing a matched key are rewritten, so loading new keys is a plain append.
        A table without date partitioning is treated as one partition. ``replacing`` overrides the keys to
        delete, for callers that also retract rows. ``into`` is a target snapshot to use instead of the committed table.

        Existing rows are matched on their keys alone. Retained rows are copied without a shuffle, unless the
        position bitmaps of the matched rows are too large to broadcast.
        """
        target = into or self._compatible(name, dict(rows.dtypes))
        if target is None:
            return self.stage(name, rows)
        delete_keys_df = (rows if replacing is None else replacing).select(*keys)
        range_filter = key_range_filter(delete_keys_df, keys)
        if range_filter is None:
            return target
        partition_expr = (
            (target.periods.of_rows() if target.periods else lit(None))
            .cast("string")
            .alias(_PARTITION_COLUMN)
        )
        rebalance = target.periods.gather if target.periods else lambda df: df
        target_df = self.read(target)
        use_row_positions = self._format.name == PARQUET.name
        matched_df = semi_join(
            (with_row_positions(target_df) if use_row_positions else target_df).filter(
                range_filter
            ),
            delete_keys_df,
            keys,
        )
        with materialized(
            build_position_bitmaps(matched_df, partition_expr)
            if use_row_positions
            else matched_df.select(partition_expr).distinct()
        ) as match_locations_df:
            affected_partition_counts = {
                value or _NULL_PARTITION_VALUE: count
                for value, count in match_locations_df.groupBy(_PARTITION_COLUMN)
                .count()
                .collect()
            }
            rewrite_folders, unchanged_folders = self._divide(
                target, affected_partition_counts
            )
            if not rewrite_folders:
                rows = rebalance(rows)
            elif (
                use_row_positions
                and sum(affected_partition_counts.values()) <= _BROADCAST_MASKS
            ):
                rows = rebalance(rows).unionByName(
                    exclude_row_positions(
                        self.read(replace(target, folders=rewrite_folders)),
                        match_locations_df,
                    )
                )
            else:
                retained_df = anti_join(
                    self.read(replace(target, folders=rewrite_folders)),
                    delete_keys_df,
                    keys,
                )
                rows = rebalance(rows.unionByName(retained_df))
            # Spark's partition discovery requires all of a table's directories at the same depth under one base path.
            source_table, partition_values = _resolve_source_partition(target, name)
            staged = self.stage(
                source_table,
                rows.withColumns(partition_values),
                [*partition_values, *target.partition_by],
                target.periods,
            )
        for _ in partition_values:
            staged = next(
                iter(self.split(staged).values()), replace(staged, folders=[])
            )
        return replace(target, folders=[*unchanged_folders, *staged.folders])

    def stage_all(
        self,
        tables: Mapping[str, DataFrame],
        periods: Mapping[str, DatePartitioning] | None = None,
    ) -> dict[str, Snapshot]:
        """Stage full overwrites of several tables concurrently, with optional date partitioning per table."""
        writes = [
            partial(self.stage, name, df, (), (periods or {}).get(name))
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def split(self, snapshot: Snapshot) -> dict[str, Snapshot]:
        """Return one snapshot per value of the first partition column, without copying data."""
        column, *remaining_columns = snapshot.partition_by
        folders_by_value: dict[str, list[str]] = {}
        for folder in snapshot.folders:
            for path in (
                [folder]
                if f"/{column}=" in folder
                else self._folder.paths(f"{folder}/{column}=*")
            ):
                folders_by_value.setdefault(
                    path.partition(f"/{column}=")[2].partition("/")[0], []
                ).append(path)
        return {
            value: replace(snapshot, partition_by=remaining_columns, folders=paths)
            for value, paths in folders_by_value.items()
        }

    def commit(
        self,
        changes: Mapping[str, Snapshot | None],
        batches: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically publish staged snapshots to readers. A ``None`` snapshot drops the table.

        ``batches`` maps each stream to the ID of the micro-batch being committed.
        """
        with self._commit_lock:
            last_commit = self._last_commit()
            tables = last_commit["tables"] | {
                name: snapshot and asdict(snapshot)
                for name, snapshot in changes.items()
            }
            manifest = {
                "version": last_commit["version"] + 1,
                "tables": {name: entry for name, entry in tables.items() if entry},
                "batches": last_commit["batches"] | dict(batches or {}),
            }
            manifest_json = json.dumps(manifest)
            self._folder.create_text(
                _commit_file_path(manifest["version"]), manifest_json
            )
            self._known_commit = json.loads(manifest_json)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        periods: DatePartitioning | None = None,
    ) -> DataFrame:
        """Overwrite a table, commit, and return a DataFrame over the written files."""
        snapshot = self.stage(name, rows, partition_by, periods)
        self.commit({name: snapshot})
        return self.read(snapshot)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table and commit."""
        self.commit({name: self.stage_append(name, rows)})

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name, snapshot in self.tables().items():
            self.read(snapshot).createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List the directories that no current table references, for the platform's retention job."""
        referenced = {
            folder for table in self.tables().values() for folder in table.folders
        }
        referenced_parents = {
            parent.as_posix()
            for folder in referenced
            for parent in PurePosixPath(folder).parents
        }

        def find_unreferenced(pattern: str) -> Iterator[str]:
            for folder in self._folder.paths(pattern):
                if folder not in referenced:
                    yield from (
                        find_unreferenced(f"{folder}/*=*")
                        if folder in referenced_parents
                        else [f"{self.root}/{folder}"]
                    )

        return list(find_unreferenced("[^_]*/*"))

    def _last_commit(self) -> dict:
        """Return the latest commit. Once one is cached, the log is listed only if a newer version exists."""
        manifest = self._known_commit
        if not manifest["version"] or self._folder.exists(
            _commit_file_path(manifest["version"] + 1)
        ):
            if name := self._folder.last_name("_commits/*.json"):
                manifest = self._known_commit = json.loads(
                    self._folder.read_text(f"_commits/{name}")
                )
        return manifest

    def _compatible(self, name: str, columns: Mapping[str, str]) -> Snapshot | None:
        """Return the table's committed snapshot, if any. Raise ``ValidationError`` on a schema mismatch."""
        existing = self.tables().get(name)
        if existing and (
            schema_diff := set(existing.columns.items()) ^ set(columns.items())
        ):
            raise ValidationError(
                f"The rows differ from table {name} in columns {sorted(schema_diff)}"
            )
        return existing

    def _list_and_load(self, folders: tuple[str, ...], schema: str) -> DataFrame:
        reader = (
            self.spark.read.format(self._format.name)
            .options(**self._format.read_options)
            .schema(schema)
        )
        if folders:
            reader = reader.option(
                "basePath", f"{self.root}/{folders[0].partition('/')[0]}"
            )
        return reader.load([f"{self.root}/{folder}" for folder in folders])

    def _divide(
        self, snapshot: Snapshot, periods: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Split a snapshot's directories into those holding the given date partitions and the rest."""
        if not periods:
            return [], list(snapshot.folders)
        if not snapshot.periods:
            return list(snapshot.folders), []
        matched_folders, unmatched_folders = [], []
        for folder in snapshot.folders:
            partition_globs = [
                f"{column}=*"
                for column in (*snapshot.partition_by, _PARTITION_COLUMN)
                if f"/{column}=" not in folder
            ]
            leaves = (
                self._folder.paths("/".join([folder, *partition_globs]))
                if partition_globs
                else [folder]
            )
            matched_leaves = {
                leaf for leaf in leaves if leaf.rpartition("=")[2] in periods
            }
            matched_folders += sorted(matched_leaves)
            unmatched_folders += (
                [leaf for leaf in leaves if leaf not in matched_leaves]
                if matched_leaves
                else [folder]
            )
        return matched_folders, unmatched_folders


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _new_write_dir(table: str) -> str:
    return f"{table}/write_id={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def _resolve_source_partition(
    snapshot: Snapshot, name: str
) -> tuple[str, dict[str, Column]]:
    """Return the table name a snapshot was written under and the partition values it was split on."""
    source_table, _, *segments = (
        snapshot.folders[0].split("/") if snapshot.folders else (name, None)
    )
    partition_values = dict(segment.split("=", 1) for segment in segments)
    return source_table, {
        key: lit(value)
        for key, value in partition_values.items()
        if key not in (*snapshot.partition_by, _PARTITION_COLUMN)
    }
