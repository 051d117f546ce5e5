"""Stored warehouse tables: layer folders, full refresh and read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import shared_dir

LAYERS = ("raw", "staging", "dwh")


class Warehouse:
    """Tables stored as Parquet folders under ``root/<layer>/<table>``.

    Silver and gold tables are fully rebuilt (overwrite); raw and control
    tables only ever grow, one ``_load=<batch>`` folder per load.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A warehouse in the session's shared folder (``spark.checkpoint.dir``)."""
        return cls(spark, f"{shared_dir(spark)}/{name}")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, layer: str, table: str | None = None) -> bool:
        path = self.path(layer, table) if table else f"{self.root}/{layer}"
        fs, hpath = self._fs_path(path)
        return bool(fs.exists(hpath))

    def folders(self, layer: str, table: str) -> list[str]:
        """The names of the folders right under a table's folder."""
        fs, hpath = self._fs_path(self.path(layer, table))
        if not fs.exists(hpath):
            return []
        return [entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory()]

    def init_layers(self, control_tables: tuple[str, ...] = ()) -> None:
        """Create the layer folders and the given raw control tables if missing."""
        for layer in LAYERS:
            fs, hpath = self._fs_path(f"{self.root}/{layer}")
            fs.mkdirs(hpath)
        for table in control_tables:
            fs, hpath = self._fs_path(self.path("raw", table))
            fs.mkdirs(hpath)

    def layers(self) -> list[str]:
        """The layer folders that exist."""
        return [layer for layer in LAYERS if self.exists(layer)]

    def overwrite(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Replace the table with ``df`` and return the stored copy."""
        df.write.mode("overwrite").parquet(self.path(layer, table))
        return self.read(layer, table)

    def overwrite_folders(self, df: DataFrame, layer: str, table: str, column: str) -> None:
        """Replace the table's folders for the values of ``column`` in ``df``; leave the others."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(self.path(layer, table)))

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Add rows to a table that only grows."""
        df.write.mode("append").parquet(self.path(layer, table))

    def write_batch(self, df: DataFrame, layer: str, table: str, batch_id: str) -> None:
        """Add one load to an append-only table as its own ``_load=<batch>`` folder.

        Writing the same batch again replaces that folder, so a replayed load
        never duplicates rows; other loads are untouched.
        """
        df.write.mode("overwrite").parquet(f"{self.path(layer, table)}/_load={batch_id}")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def read_or_empty(self, layer: str, table: str, schema) -> DataFrame:
        """The stored table read with ``schema`` (empty when nothing is stored)."""
        if self.exists(layer, table):
            return self.spark.read.schema(schema).parquet(self.path(layer, table))
        return self.spark.createDataFrame([], schema)
