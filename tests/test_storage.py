from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, sign
from spendrisk.runtime import get_checkpoint_dir
from spendrisk.sources.folders import IncompleteOutputError, VersionStore
from spendrisk.sources.table import DAY, REMOVED, DatePartitionedTable, Table
from tests.support import assert_same_rows


def make_id_value_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs(id, value)"
    )


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with store.publish("first") as first:
        spark.range(1).write.parquet(first.path)
    with pytest.raises(InterruptedError), store.publish("second") as second:
        spark.range(2).write.parquet(second.path)
        raise InterruptedError
    assert store.current() == first

    with store.publish() as third:
        spark.range(3).write.parquet(third.path)
    assert list(store.newest_first()) == [third, first]


@pytest.mark.parametrize("max_changes", [2, 64])
def test_upserts_and_deletes_resolve_to_latest_write_per_key(
    spark, tmp_path, max_changes
):
    table = Table(spark, str(tmp_path), ["id"], max_changes)
    table.replace(make_id_value_df(spark, (1, "a"), (2, "a"), (3, "a")))
    snapshot_df = table.read()
    table.add(make_id_value_df(spark, (2, "b"), (4, "b")), batch=0)
    table.add(
        make_id_value_df(spark, (2, "c"), (3, "c"), (4, "c")).withColumn(
            REMOVED, col("id") > 2
        ),
        batch=1,
    )
    table.add(make_id_value_df(spark, (4, "d")), batch=2)

    assert_same_rows(table.read(), [(1, "a"), (2, "c"), (4, "d")])
    assert_same_rows(snapshot_df, [(1, "a"), (2, "a"), (3, "a")])
    assert table.last_batch() == 2


def test_table_without_key_appends_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), max_changes=2)
    for value in "aab":
        table.add(make_id_value_df(spark, (1, value)))
    assert_same_rows(table.read(), [(1, "a"), (1, "a"), (1, "b")])


def test_weekly_partitions_are_read_and_compacted_independently(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), ["id"], max_pieces=2)

    def write_changes(*rows):
        table.add(
            make_id_value_df(spark, *rows).withColumns(
                {DAY: sign("id"), REMOVED: col("value") == "gone"}
            )
        )

    write_changes((-1, "a"), (1, "a"), (2, "a"), (3, "a"))
    untouched_partition_files = table.read([-1]).inputFiles()
    for change in [(1, "b"), (2, "gone"), (1, "c"), (4, "d")]:
        write_changes(change)

    reopened = DatePartitionedTable(spark, str(tmp_path), ["id"])
    assert_same_rows(
        reopened.read().drop(DAY), [(-1, "a"), (1, "c"), (3, "a"), (4, "d")]
    )
    assert_same_rows(reopened.last_added().drop(DAY), [(4, "d")])
    assert sorted(reopened.read([-1]).inputFiles()) == sorted(untouched_partition_files)
    assert len(reopened.read([1]).inputFiles()) <= len(untouched_partition_files) + 1
    assert reopened.read([2]).isEmpty() and reopened.read([7]).isEmpty()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"])
    with pytest.raises(IncompleteOutputError):
        table.read()
    table.replace(make_id_value_df(spark, (1, "a")))
    failing_df = spark.range(4).select(
        col("id").cast("int"), raise_error("stopped").cast("string").alias("value")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.add(failing_df)
    assert_same_rows(table.read(), [(1, "a")])


def test_cluster_requires_configured_checkpoint_dir():
    def make_fake_cluster_session(conf, checkpoint_dirs):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    checkpoint_dirs = []
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session(
                {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
            )
        )
        == "hdfs:///shared"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}, checkpoint_dirs))
