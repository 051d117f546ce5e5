"""Silver sales kept current by a stream of raw rows, with monthly totals per salesperson.

Silver lines are stored in folders by a hash of their order.  A micro-batch is merged with the
stored lines of the folders it touches: the newest load of each line stays, so rows that are
old or sent again change nothing and batches may come in any order.  Only the touched folders
are written again, together with their monthly totals.

A batch touches most folders, so each one costs about as much as the stored table.  A run
therefore takes all new files in one batch unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.latest import keep_latest, load_order
from tallyspark.plans import silver
from tallyspark.plans.warehouse import Warehouse
from tallyspark.sources import specs

LINES, TOTALS, MERGED = "sales_lines", "sales_totals", "sales_lines_merged"
COLUMNS = [*specs.SALES.names, "_source_file", "_ingested_at"]
MONTH = ["employee_id", "year", "month"]


def read_raw_sales_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                          files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of the raw sales table under ``folder`` as a stream.

    A batch takes all of them, or at most ``files_per_trigger``.
    """
    stream = spark.readStream.schema(specs.SALES.raw_schema()).option("pathGlobFilter", glob)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(folder)


class SalesLines:
    """The stored lines and totals, in ``folders`` folders.

    A small batch rewrites only the folders of its orders, so more folders suit small batches.
    Their number is fixed once lines are stored.
    """

    def __init__(self, warehouse: Warehouse, folders: int = 16):
        self.warehouse = warehouse
        self.folders = folders

    def merge(self, raw: DataFrame, epoch: int | None = None) -> None:
        """Merge raw rows into the stored lines; doing it again changes nothing."""
        arrived = silver.typed(raw, specs.SALES).select(
            *COLUMNS, "_batch_id", F.pmod(F.xxhash64("order_id"), F.lit(self.folders)).cast("int").alias("folder"))
        touched = [r.folder for r in arrived.select("folder").distinct().collect()]
        if not touched:
            return
        known = (Warehouse(raw.sparkSession, self.warehouse.root)
                 .read_or_empty("staging", LINES, arrived.schema).filter(F.col("folder").isin(touched)))
        values = [F.col(c).desc_nulls_last() for c in specs.SALES.names if c not in specs.SALES.dedup_key]
        line = ["folder", *specs.SALES.dedup_key]
        merged = keep_latest(known.unionByName(arrived).repartition(*line), line, load_order() + values)
        self.warehouse.overwrite(merged, "staging", MERGED)
        self.publish()

    def publish(self) -> None:
        """Put the last merge in place of the folders it touched.

        Lines are merged into a table of their own first.  If a run stops while folders are
        being replaced, the next one replaces them again from there.
        """
        if not self.warehouse.exists("staging", f"{MERGED}/_SUCCESS"):
            return
        merged = self.warehouse.read("staging", MERGED)
        totals = (merged.groupBy("folder", "employee_id", F.year("order_date").alias("year"),
                                 F.month("order_date").alias("month"))
                  .agg(F.sum("net_amount").cast(T.DecimalType(30, 4)).alias("actual_sales")))
        self.warehouse.overwrite_folders(merged, "staging", LINES, "folder")
        self.warehouse.overwrite_folders(totals, "staging", TOTALS, "folder")

    def silver(self) -> DataFrame:
        """The newest load of each line."""
        raw = self.warehouse.spark.createDataFrame([], specs.SALES.raw_schema())
        schema = silver.typed(raw, specs.SALES).select(*COLUMNS).schema
        return self.warehouse.read_or_empty("staging", LINES, schema).select(*COLUMNS)

    def monthly_actuals(self) -> DataFrame:
        """Net sales per employee and month over the stored lines."""
        schema = "employee_id string, year int, month int, actual_sales decimal(30,4)"
        return (self.warehouse.read_or_empty("staging", TOTALS, schema).filter("employee_id IS NOT NULL").groupBy(*MONTH)
                .agg(F.sum("actual_sales").cast(T.DecimalType(30, 4)).alias("actual_sales")))


def run_sales_stream(raw_stream: DataFrame, lines: SalesLines, checkpoint: str) -> SalesLines:
    """Merge everything the stream has to offer, then stop; a later run goes on from there."""
    lines.publish()
    (raw_stream.writeStream.foreachBatch(lines.merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return lines
