"""Helpers that run a streaming query over the data that arrived since the last run, then stop.

Each checkpoints to ``folder``, which must be on shared storage. Rerunning with the same folder,
after an interruption or on a schedule, neither loses nor duplicates rows. None of them uses Python
callbacks from the stream, so no port needs to be opened.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from skyledger.session import session_settings
from skyledger.workspace import SharedPath

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise snapshots are uploaded in the background, and a short run ends before that happens.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def append_to_table(rows: DataFrame, folder: str, partition_by: str) -> DataFrame:
    """Append the stream to the Parquet table ``<folder>/rows`` and return the whole table."""
    path = f"{folder}/rows"
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(partition_by)
        .option("path", path)
    )
    _await_query(_start_query(writer, folder))
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def update_aggregate(
    aggregate: DataFrame, folder: str, many_keys: bool = False
) -> DataFrame:
    """Update a streaming aggregation with new data and return its current rows.

    ``aggregate`` is a ``groupBy(...).agg(...)`` of counts, integer sums, minima, maxima and
    bitwise ORs. For these, the checkpointed state equals the result, so executors read it from
    the state store in parallel. There is no watermark, so late rows are never dropped. Set
    ``many_keys`` if the state grows with the data, to keep it on disk (RocksDB) instead of in memory.
    """
    spark = aggregate.sparkSession
    with session_settings(spark, _ROCKSDB_STATE_SETTINGS if many_keys else {}):
        query = _start_query(
            aggregate.writeStream.format("noop").outputMode("update"), folder
        )
    _await_query(query)
    if not _list_committed_batches(spark, folder):
        return spark.createDataFrame([], aggregate.schema)
    return _rename_state_columns(
        aggregate, spark.read.format("statestore").load(f"{folder}/checkpoint")
    )


@dataclass(frozen=True)
class AggregateUpdate:
    """Current rows of an aggregate: a full snapshot if ``complete``, otherwise only changed rows."""

    rows: DataFrame
    complete: bool


@contextmanager
def next_update(
    aggregate: DataFrame, folder: str, edition: str
) -> Iterator[AggregateUpdate]:
    """Run ``update_aggregate`` and yield only the changes that have not been published yet.

    A full refresh is needed on the first run, after a failed ``with`` block, and when ``edition``
    changes. In those cases the update is ``complete`` and must replace all published output.
    ``edition`` identifies the configuration that the published rows depend on.
    """
    spark = aggregate.sparkSession
    snapshot_df = update_aggregate(aggregate, folder, many_keys=True)
    batch_ids = _list_committed_batches(spark, folder)
    journal_dir = SharedPath(spark, folder) / "published"
    entries = journal_dir.children()
    last_entry = entries[-1].partition("_")[2] if entries else None
    published_batch_id = next(
        (batch_id for batch_id in batch_ids if f"{batch_id}_{edition}" == last_entry),
        None,
    )

    (journal_dir / f"{len(entries):010d}_started").touch()
    if published_batch_id is None:
        yield AggregateUpdate(snapshot_df, complete=True)
    elif published_batch_id == batch_ids[-1]:
        yield AggregateUpdate(snapshot_df.limit(0), complete=False)
    else:
        reader = spark.read.format("statestore").option("readChangeFeed", True)
        changes_df = reader.load(
            f"{folder}/checkpoint", changeStartBatchId=published_batch_id + 1
        )
        latest_df = changes_df.groupBy("key").agg(
            F.max_by("value", "batch_id").alias("value")
        )
        yield AggregateUpdate(
            _rename_state_columns(aggregate, latest_df), complete=False
        )
    if batch_ids:
        (journal_dir / f"{len(entries) + 1:010d}_{batch_ids[-1]}_{edition}").touch()


@dataclass(frozen=True)
class Delivery:
    """A numbered batch of unprocessed rows, together with all rows ingested so far."""

    number: int
    new_rows: DataFrame
    all_rows: DataFrame


@contextmanager
def next_delivery(rows: DataFrame, folder: str) -> Iterator[Delivery]:
    """Append the stream to a staging table and yield the unprocessed rows as a batch.

    The delivery is committed when the ``with`` block exits without an error. Until then each run
    replays it, along with any newly arrived rows, so the block must be idempotent.
    """
    progress_dir = SharedPath(rows.sparkSession, folder)
    delivery_number = len((progress_dir / "finished").children())
    staged_df = append_to_table(
        rows.withColumn("delivery", F.lit(delivery_number)), folder, "delivery"
    )
    pending_df = staged_df.where(F.col("delivery") == delivery_number)
    yield Delivery(
        delivery_number, pending_df.drop("delivery"), staged_df.drop("delivery")
    )
    if (progress_dir / "rows" / f"delivery={delivery_number}").exists():
        (progress_dir / "finished" / str(delivery_number)).touch()


def _list_committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Return the IDs of the committed micro-batches retained in the checkpoint, oldest first."""
    file_names = SharedPath(spark, f"{folder}/checkpoint/commits").children()
    return sorted(int(name) for name in file_names if name.isdigit())


def _rename_state_columns(aggregate: DataFrame, state_df: DataFrame) -> DataFrame:
    fields = aggregate.schema.toNullable().fields
    key_count = len(state_df.schema["key"].dataType)
    # State values are named after their aggregate function, so names can repeat. Cast by position.
    state_fields = [
        *state_df.schema["key"].dataType,
        *state_df.schema["value"].dataType,
    ]
    if [f.dataType.simpleString() for f in state_fields] != [
        f.dataType.simpleString() for f in fields
    ]:
        raise ValueError(
            f"the stream's state is not laid out like {aggregate.schema.simpleString()}"
        )
    renamed_df = state_df.select(
        F.col("key").cast(StructType(fields[:key_count])),
        F.col("value").cast(StructType(fields[key_count:])),
    )
    return renamed_df.select("key.*", "value.*")


def _start_query(writer: DataStreamWriter, folder: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(availableNow=True).start()


def _await_query(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
