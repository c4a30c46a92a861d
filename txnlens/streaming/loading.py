"""Load CSV exports as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from txnlens.jobs.loading import compute_file_totals, classify_lines
from txnlens.operators.frames import create_local_df
from txnlens.sources.tables import SCHEMAS
from txnlens.streaming.base import StreamJob


class ExportLoader(StreamJob):
    """Append streamed export lines to the typed table and the quarantine exactly once.

    Both are partitions of the same file sink, so Spark commits each batch to them atomically.
    """

    def table(self) -> DataFrame:
        """Return all lines processed so far.

        Use ``get_loaded_transactions`` and ``get_quarantined_lines`` to select each subset.
        """
        schema = classify_lines(
            create_local_df(self.spark, [], SCHEMAS["txn_csv"])
        ).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/lines")

    def result(self) -> DataFrame:
        return compute_file_totals(self.table())

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            classify_lines(stream_df)
            .writeStream.format("parquet")
            .partitionBy("status")
        )
        return writer.option("path", f"{self.folder}/lines")
