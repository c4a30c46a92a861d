"""Intermediate tables on shared storage, which truncate lineage and survive executor loss."""

from collections.abc import Sequence
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from txnlens.session import new_run_folder, session_setting

# Upstream shuffle files are not needed once a table is written, so free their disk space.
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)

# Keep Arrow batches small: each one sent to Python has several copies outside the executor heap.
_ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new persistent directory and read it back."""
    return write_and_read(df, new_run_folder(df.sparkSession, name))


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    spark = df.sparkSession
    with session_setting(spark, *_SHUFFLE_CLEANUP_CONF), session_setting(
        spark, *_ARROW_BATCH_SIZE_CONF
    ):
        df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """A temporary directory for one job's intermediate tables.

    The directory is deleted when the ``with`` block exits, so persist any result with the
    module-level ``store`` first.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_run_folder(spark, f"{name}-scratch")
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        sc = self._spark.sparkContext
        scratch_dir = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        scratch_dir.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        return write_and_read(df, self.new_path(), partition_by)
