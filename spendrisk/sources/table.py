"""Merge-on-read upserts on plain Parquet, stored as a snapshot plus subsequent deltas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from spendrisk.sources.folders import (
    IncompleteOutputError,
    Location,
    Version,
    VersionStore,
)

# Tombstone column: set it to true on a row passed to ``add`` to delete that row's key.
REMOVED = "_removed"
# Date column of a ``DatePartitionedTable``, in days since the Unix epoch.
DAY = "_day"

_VERSION_COLUMN = "_version"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_BATCH = "-batch"
_WEEK_PARTITION_PATTERN = re.compile(r"week=(-?\d+)")
_DAYS_PER_WEEK = 7


class Table:
    """A table with atomic, incremental writes that store only the changed rows.

    Rows are upserted on ``key``, which must be non-null, or appended if there is no key. Once
    ``max_changes`` deltas have accumulated, the next write first compacts them into a new
    snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        max_changes: int = 64,
    ):
        self.spark = spark
        self.key = list(key)
        self.max_changes = max_changes
        self._versions = VersionStore(spark, path)

    def read(self) -> DataFrame:
        """Return the current table contents, isolated from later writes."""
        snapshot, deltas = self._live()
        if not deltas:
            if snapshot is None:
                raise IncompleteOutputError(
                    f"No table has been written to {self._versions.path}."
                )
            return self.spark.read.parquet(snapshot.path)

        deltas_df = self.spark.read.parquet(*(version.path for version in deltas))
        latest_df = _get_latest_records(deltas_df, self.key if len(deltas) > 1 else ())
        if snapshot is None:
            return latest_df
        snapshot_df = self.spark.read.parquet(snapshot.path)
        unchanged_df = (
            snapshot_df.join(deltas_df, self.key, "anti").select(*snapshot_df.columns)
            if self.key
            else snapshot_df
        )
        return unchanged_df.unionByName(latest_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with self._versions.publish(
            _format_version_label(_SNAPSHOT, self.last_batch())
        ) as version:
            df.write.parquet(version.path)

    def add(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert or append ``df`` and record its micro-batch ID. Keys must be unique within ``df``."""
        if len(self._live()[1]) >= self.max_changes:
            self.replace(self.read())
        with self._versions.publish(_format_version_label(_CHANGES, batch)) as version:
            _with_version_columns(df, version.number).write.parquet(version.path)

    def last_batch(self) -> int | None:
        """Return the micro-batch ID of the latest write, if it recorded one."""
        return _last_batch_id(self._versions)

    def _live(self) -> tuple[Version | None, list[Version]]:
        deltas = []
        for version in self._versions.newest_first():
            if version.label.startswith(_SNAPSHOT):
                return version, deltas
            deltas.append(version)
        return None, deltas


class DatePartitionedTable:
    """A ``Table`` for unbounded data. Rows have a ``DAY`` column, and keys are unique within a day.

    Each write adds a segment, sorted by day, to every affected week partition. Reads prune partitions
    by week, and Parquet statistics skip the other days within them. Each week is compacted separately,
    when a write to it finds ``max_pieces`` segments, so inactive partitions are never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        max_pieces: int = 64,
    ):
        self.spark = spark
        self.key = list(key)
        self.max_pieces = max_pieces
        self._versions = VersionStore(spark, path)
        self._listed: tuple[Version | None, dict[int, tuple[str, ...]]] = (None, {})

    def read(self, days: Sequence[int] | None = None) -> DataFrame:
        """Return the current rows for ``days``, or for all days if omitted."""
        if days is None:
            return self._read_weeks(self._pieces())
        return self._read_weeks({day // _DAYS_PER_WEEK for day in days}).filter(
            col(DAY).isin(list(days))
        )

    def add(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert or append ``df`` and record its micro-batch ID. Keys must be unique per day within ``df``."""
        df = df.withColumn(DAY, col(DAY).cast("long"))
        segments = self._pieces()
        with self._versions.publish(_format_version_label(_CHANGES, batch)) as version:
            _write_week_partitions(
                _with_version_columns(df, version.number), f"{version.path}/added"
            )
            added_weeks = self._list(version, "added")
            if not added_weeks:
                _with_version_columns(df, version.number).limit(0).write.parquet(
                    f"{version.path}/empty"
                )
            if weeks_to_compact := [
                week
                for week in added_weeks
                if len(segments.get(week, ())) >= self.max_pieces
            ]:
                _write_week_partitions(
                    _with_version_columns(
                        self._read_weeks(weeks_to_compact), version.number - 1
                    ),
                    f"{version.path}/folded",
                )

    def last_batch(self) -> int | None:
        """Return the micro-batch ID of the latest write, if it recorded one."""
        return _last_batch_id(self._versions)

    def last_added(self) -> DataFrame:
        """Return the rows added by the latest write."""
        return _get_latest_records(
            self._open(list(self._list(self._versions.current(), "added").values())), ()
        )

    def _read_weeks(self, weeks: Iterable[int]) -> DataFrame:
        segments = self._pieces()
        week_paths = [segments.get(week, ()) for week in weeks]
        needs_dedup = self.key and any(len(paths) > 1 for paths in week_paths)
        versioned_df = self._open([path for paths in week_paths for path in paths])
        return _get_latest_records(
            versioned_df, [DAY, *self.key] if needs_dedup else ()
        )

    def _open(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.parquet(*paths)
        latest_version = self._versions.current()
        schema_path = next(
            iter(self._list(latest_version, "added").values()),
            f"{latest_version.path}/empty",
        )
        return self.spark.read.parquet(schema_path).limit(0)

    def _pieces(self) -> dict[int, tuple[str, ...]]:
        """Return the segment paths for each week. Listings are cached, so each version is listed only once."""
        cached_version, segments = self._listed[0], dict(self._listed[1])
        new_versions = list(
            takewhile(
                lambda version: version != cached_version, self._versions.newest_first()
            )
        )
        for version in reversed(new_versions):
            segments |= {
                week: (path,) for week, path in self._list(version, "folded").items()
            }
            segments |= {
                week: (*segments.get(week, ()), path)
                for week, path in self._list(version, "added").items()
            }
        self._listed = (new_versions[0] if new_versions else cached_version, segments)
        return segments

    def _list(self, version: Version, subdir: str) -> dict[int, str]:
        matches = map(
            _WEEK_PARTITION_PATTERN.fullmatch,
            Location(self.spark, f"{version.path}/{subdir}").child_names(),
        )
        return {
            int(match[1]): f"{version.path}/{subdir}/{match[0]}"
            for match in matches
            if match
        }


def _write_week_partitions(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by week. Rebalancing gives small weeks one file and splits large ones across tasks."""
    rebalanced_df = df.withColumn("week", floor(col(DAY) / _DAYS_PER_WEEK)).hint(
        "rebalance", "week"
    )
    rebalanced_df.sortWithinPartitions("week", DAY).write.parquet(
        path, partitionBy="week"
    )


def _with_version_columns(df: DataFrame, version: int) -> DataFrame:
    is_removed = coalesce(REMOVED, lit(False)) if REMOVED in df.columns else lit(False)
    return df.withColumns({REMOVED: is_removed, _VERSION_COLUMN: lit(version)})


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record per key, or all records if there is no key, excluding tombstones."""
    if key:
        latest_version = F.max(_VERSION_COLUMN).over(Window.partitionBy(*key))
        df = df.withColumn("_newest", latest_version).filter(
            col(_VERSION_COLUMN) == col("_newest")
        )
    return df.filter(~col(REMOVED)).drop(REMOVED, _VERSION_COLUMN, "_newest")


def _last_batch_id(versions: VersionStore) -> int | None:
    latest_version = versions.newest()
    batch_id = latest_version.label.partition(_BATCH)[2] if latest_version else ""
    return int(batch_id) if batch_id else None


def _format_version_label(kind: str, batch: int | None) -> str:
    return kind if batch is None else f"{kind}{_BATCH}{batch}"
