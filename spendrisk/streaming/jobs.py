"""Shared utilities for streaming jobs: directory layout, triggers and exactly-once table writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendrisk.sources.table import DAY, DatePartitionedTable, Table

# Late rows are never dropped, so there is no watermark to evict state. Keep it off-heap in RocksDB.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_finished(self) -> DataFrame:
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job whose checkpoint and tables are stored in ``folder``. Reusing the folder resumes the job.

    With an ``interval`` such as ``"1 minute"`` the job runs until it is stopped. Without one it
    processes all available data and terminates.
    """

    folder: str
    interval: str | None = None

    def table(self, spark: SparkSession, name: str, key: Sequence[str]) -> Table:
        return Table(spark, f"{self.folder}/{name}", key)

    def dated_table(
        self, spark: SparkSession, name: str, key: Sequence[str] = ()
    ) -> DatePartitionedTable:
        return DatePartitionedTable(spark, f"{self.folder}/{name}", key)

    def configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").trigger(
            **trigger
        )

    def for_each_update(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
        with _use_state_defaults(stream_df.sparkSession):
            return (
                self.configure(stream_df.writeStream)
                .outputMode("update")
                .foreachBatch(process_batch)
                .start()
            )

    def keep_current(
        self, aggregated_df: DataFrame, table_name: str, key: Sequence[str]
    ) -> LiveTable:
        """Upsert each micro-batch's updated aggregates into a table."""
        table = self.table(aggregated_df.sparkSession, table_name, key)
        return LiveTable(
            self.for_each_update(
                aggregated_df,
                lambda batch_df, batch_id: add_batch_idempotently(
                    table, batch_df, batch_id
                ),
            ),
            table.read,
        )


def collect_distinct_days(df: DataFrame) -> list[int]:
    """Collect the distinct ``DAY`` values to the driver. The result size is bounded by the date range."""
    return [day for (day,) in df.select(DAY).distinct().collect()]


def add_batch_idempotently(
    table: Table | DatePartitionedTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch to the table, unless it is a replay of a batch that is already committed."""
    if table.last_batch() == batch_id:
        # Force evaluation: Spark commits a batch's state only after its rows have been computed.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.add(batch_df, batch_id)


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies the session config at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
