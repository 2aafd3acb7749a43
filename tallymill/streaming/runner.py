"""Write streaming micro-batches to a store with exactly-once semantics.

A job's `root` holds both the Spark checkpoint and the job's tables, which must be kept together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.filesystem import Location, PathLike
from tallymill.incremental.store import Store, generate_write_folder_name
from tallymill.plans.tasks import SHUFFLE_PARTITIONS_SETTING, task_count
from tallymill.session import session_settings

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# State that is never evicted must be stored on disk rather than on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with one partition per batch. Existing data is never rewritten.

    The partition count is unbounded, so commits track only the few writes that readers must skip.
    """

    name: str
    schema: str

    def add(self, store: Store, batch_id: int, df: DataFrame) -> None:
        """Write a batch's rows, marking writes from its previous attempts as abandoned."""
        folder = f"{store.root}/{self.name}/batch={batch_id}"
        previous_writes = Location(store.spark, f"{folder}/write=*").matches()
        store.state.abandoned += [path.rpartition("=")[2] for path in previous_writes]
        df.write.parquet(f"{folder}/{generate_write_folder_name()}")

    def read(self, spark: SparkSession, root: PathLike) -> DataFrame:
        """Read the rows of all committed batches."""
        state = Store(spark, root).state
        folder = f"{root}/{self.name}"
        folders = [folder] if Location(spark, folder).exists() else []
        df = spark.read.schema(f"{self.schema}, batch bigint, write string").parquet(
            *folders
        )
        is_committed = (F.col("batch") <= state.last_batch) & ~F.col("write").isin(
            state.abandoned
        )
        return df.filter(is_committed).drop("batch", "write")


def start_stream(
    stream: DataFrame,
    root: PathLike,
    process_batch: Callable[[Store, DataFrame, int], None],
    every: str | None,
    *,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch and then commits the store.

    `every` is a trigger interval such as `"1 minute"`; if None, the query processes all
    available data and stops. Spark replays the last batch after a crash, so each commit records
    the batch ID and already committed batches are skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if store.claim_batch(query_id, batch_id):
            process_batch(store, batch_df, batch_id)
            store.commit()
        elif stateful:
            # Spark commits its state store only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    with session_settings(spark, _state_settings(spark) if stateful else {}):
        return writer.start()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings for a new query, respecting any provider set on the session."""
    provider_config = (
        _ROCKSDB_STATE_CONFIG if spark.conf.get(_STATE_PROVIDER, None) is None else {}
    )
    return {SHUFFLE_PARTITIONS_SETTING: str(task_count(spark)), **provider_config}
