"""Shared streaming utilities for starting and resuming jobs and deduplicating redeliveries."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnlens.operators.frames import aggregate, cached, project
from txnlens.session import is_local_mode

# Messages may arrive arbitrarily late, so state never expires. RocksDB lets it outgrow the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_CLUSTER_PARTITIONS = 200


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job, triggering a micro-batch every ``interval``, such as '1 minute'.

        Without an interval, the job processes all available input and then stops.
        """
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        partition_conf = {
            "spark.sql.shuffle.partitions": str(_get_state_partitions(self.spark))
        }
        with _use_default_conf(self.spark, _STATE_STORE_CONF | partition_conf):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where the key first appears.

    Requires update mode and assumes that rows with the same key are identical.

    A streaming ``dropDuplicates`` would send all duplicates of a row to one task, whereas an
    aggregation combines them before the shuffle. ``current_timestamp`` is fixed per batch, even on
    replay after a failure, so a row is new if its first-seen and last-seen timestamps are equal.
    """
    timestamped_df = project(stream_df, "*", batch="current_timestamp()")
    value_aggs = {
        name: f"first({name})" for name in stream_df.columns if name not in key
    }
    aggregated_df = aggregate(
        timestamped_df, key, **value_aggs, is_new="min(batch) = max(batch)"
    )
    return aggregated_df.filter("is_new").drop("is_new")


def for_each_stateful_batch(
    stream_df: DataFrame, output_mode: str, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Create a ``foreachBatch`` sink that fully materializes each batch of a stateful stream.

    Spark commits state only when the whole batch is computed. ``handler`` alone might not trigger
    that, for example when it skips a replayed batch that is already published.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.write.format("noop").mode("append").save()
            handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def _get_state_partitions(spark: SparkSession) -> int:
    """Use one partition per core, with headroom on clusters since state is never repartitioned."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)


@contextmanager
def _use_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user has not set. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
