"""Batch and streaming readers for the five Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txnlens.schema import FIELD_TYPES

_FIELDS_DDL = ", ".join(f"{name} {dtype}" for name, dtype in FIELD_TYPES.items())

SCHEMAS = {
    "txn_log": f"txn_id bigint, {_FIELDS_DDL}",
    "txn_csv": "line_id bigint, file_name string, line string",
    "txn_feed": f"msg_id bigint, txn_id bigint, sent_at timestamp_ntz, {_FIELDS_DDL}",
    "scored_txns": "txn_id bigint, model string, isfraud int, predictedfraud double, score double",
    "tree_nodes": (
        "node_id bigint, model string, parent_id bigint, split_feature string, category string, "
        "observed_min double, observed_max double, lower_bound double, upper_bound double, "
        "prediction int, probability double"
    ),
}

# Approximate micro-batch input size per core when a stream is processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", get_batch_bytes(spark)
    )
    # Use a glob so that a single file also matches; a plain path would have to be a directory.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def get_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
