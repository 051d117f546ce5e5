"""Continuous ingestion of daily sales files as they land in a drop folder.

Spark's ``binaryFile`` stream lists new files under the drop (oldest
modification time first) and hands each micro-batch to the batch ingestion
code.  The micro-batch's id comes from the stream's checkpoint and epoch, so a
replayed epoch rewrites the same ``_load`` folders instead of adding rows,
and the checkpoint's file log guarantees each file belongs to one epoch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.plans.warehouse import Warehouse
from tallyspark.sources import specs
from tallyspark.sources.ingest import CSV, Ingestor, relative_path


def drop_stream(spark: SparkSession, drop_dir: str, glob: str = "SRC01_*",
                files_per_trigger: int = 4) -> DataFrame:
    """New files of the drop as ``(path, modification_time, length, content)`` rows.

    Paths are made relative to the drop folder, so they read like the drop's
    own listing (``inbox/<folder>/<file>``).
    """
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("modificationTime", T.TimestampType()),
                           T.StructField("length", T.LongType()),
                           T.StructField("content", T.BinaryType())])
    raw = (spark.readStream.format("binaryFile").schema(schema)
           .option("pathGlobFilter", glob)
           .option("recursiveFileLookup", "true")
           .option("maxFilesPerTrigger", files_per_trigger)
           .load(drop_dir))
    return raw.select(relative_path(F.col("path"), drop_dir).alias("path"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                      "length", "content")


class SalesFileSink:
    """Loads each micro-batch's SRC01 CSV files into the warehouse's raw sales."""

    def __init__(self, warehouse: Warehouse, stream_id: str, spec: specs.RawSpec = specs.SALES):
        self.warehouse = warehouse
        self.stream_id = stream_id
        self.spec = spec

    def batch_id(self, epoch_id: int) -> str:
        return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{self.stream_id}/{epoch_id}"))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        loader = Ingestor(batch.sparkSession, self.warehouse, self.batch_id(epoch_id), loaded_at)
        loader.load_source(batch, self.spec, CSV, (".csv",), False)

    def rows(self, spark: SparkSession) -> DataFrame:
        """All committed raw sales rows landed by the stream."""
        loader = Ingestor(spark, self.warehouse, "", dt.datetime(1970, 1, 1))
        return loader.committed(self.spec)


def run_sales_file_stream(files: DataFrame, warehouse: Warehouse, checkpoint: str,
                          timeout_sec: int | None = None) -> SalesFileSink:
    """Ingest every file the stream ``files`` has now, then stop (restartable).

    ``files`` is ``drop_stream`` of a folder, or a stream over a table of landed files, which
    also holds empty files: they get their audit row.
    """
    sink = SalesFileSink(warehouse, checkpoint)
    query = (files.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_sec)
    if query.exception() is not None:
        raise query.exception()
    return sink
