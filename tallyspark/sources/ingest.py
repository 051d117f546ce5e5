"""Ingestion jobs: landed files to the append-only raw layer, with an audit log.

The file drop is a table of ``(path, modification_time, length, content)``
rows (Spark's ``binaryFile`` source gives the same shape for a folder).  A job
selects files with column expressions, spreads them over tasks, and decodes
each file inside ``mapInPandas`` so one bad file becomes a FAILED audit row
instead of a failed job.  Decoded rows are written once to a landing folder
of the batch, then appended to each raw table; the audit rows are appended to
the ingest log last.

Every load writes its own ``_load=<batch id>`` folder in each table, so
replaying a batch replaces its folders instead of adding rows.  The log is
the commit record: a raw row counts only when the log holds a SUCCESS row for
its ``(_batch_id, _source_file)``.  A run that stops between the data and the
log leaves rows nobody reads, and a resumed run loads those files again under
a new batch, so nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.plans.warehouse import Warehouse
from tallyspark.sources import specs
from tallyspark.sources.files import (FileError, align, decode_text, parse_csv,
                                      read_workbook)
from tallyspark.sources.specs import INGEST_LOG_SCHEMA, PREFIX_ROUTES, RawSpec

INBOX = "inbox/"
TARGETS = "targets/"
PLATFORM = "local"
LOG = "ingest_log"
ARCHIVE = "sales_targets_raw"
REGISTRY = "sales_target_files"

# How a file is read: CSV, or a workbook with one of three sheet rules.
CSV = "csv"
FIRST_SHEET = "first_sheet"
DATA_SHEET = "data_sheet"  # the sheet named 'Data', else the first
ALL_SHEETS = "all_sheets"  # every sheet; program_name is the sheet's name
UNSUPPORTED = "unsupported"  # any other extension: the file fails

# Marker cells of total rows in the wide target workbooks (exact match after
# stripping surrounding white space).
TOTAL_MARKERS = ("Tổng", "TONG", "TOTAL")
MONTH_COLUMNS = tuple(f"T{i}" for i in range(1, 13))

# Log columns kept beyond the audit schema: the file's identity in the drop.
STORED_LOG_SCHEMA = T.StructType(INGEST_LOG_SCHEMA.fields + [
    T.StructField("source_path", T.StringType()),
    T.StructField("file_modified_at", T.TimestampNTZType()),
])

DECODED_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),          # 'row' or 'status'
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("rows_loaded", T.IntegerType()),
    T.StructField("duration_sec", T.DoubleType()),
    T.StructField("started_at", T.TimestampNTZType()),
])

WIDE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),          # 'sheet', 'row' or 'status'
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("sheets", T.IntegerType()),       # sheets in the workbook
    T.StructField("cells", T.ArrayType(T.StringType())),  # header of a sheet, or a row
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("rows_loaded", T.IntegerType()),
    T.StructField("duration_sec", T.DoubleType()),
    T.StructField("started_at", T.TimestampNTZType()),
])


def new_batch_id() -> str:
    """A fresh id for one load (one per loader run)."""
    return str(uuid.uuid4())


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def prefix_of(path: Column) -> Column:
    """File name up to its first '_' ('' for a leading '_')."""
    return F.substring_index(file_name(path), "_", 1)


def relative_path(path: Column, folder: str) -> Column:
    """``path`` with everything up to and including ``folder/`` removed."""
    root = folder.rstrip("/") + "/"
    local = root.split(":", 1)[-1] if root.startswith("file:") else root
    return F.regexp_replace(path, r"^.*?\Q" + local + r"\E", "")


LANDED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _empty_files(spark: SparkSession, folder: str) -> list[tuple]:
    """Zero-length files under ``folder`` (Spark's file scans skip them).

    A metadata listing like the one Spark's file index makes; only the empty
    entries are kept.  Names starting with '_' or '.' are hidden, as for Spark.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    listing = fs.listFiles(base, True)
    while listing.hasNext():
        status = listing.next()
        name = status.getPath().getName()
        if status.getLen() == 0 and not name.startswith(("_", ".")):
            stamp = dt.datetime.fromtimestamp(status.getModificationTime() / 1000,
                                              dt.timezone.utc).replace(tzinfo=None)
            found.append((status.getPath().toString(), stamp, 0, bytearray()))
    return found


def read_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as ``(path, modification_time, length, content)``
    rows, with paths relative to the folder (``inbox/<sub>/<file>``).

    Empty files are included, so they get their FAILED audit row.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(folder)
             .select("path", F.col("modificationTime").cast("timestamp_ntz")
                     .alias("modification_time"), "length", "content"))
    empty = spark.createDataFrame(_empty_files(spark, folder), LANDED_SCHEMA)
    both = files.unionByName(empty)
    return both.withColumn("path", relative_path(F.col("path"), folder))


def select_files(landed: DataFrame, root: str, prefix: str | None = None,
                 extensions: tuple[str, ...] = (), newest_per_folder: bool = False
                 ) -> DataFrame:
    """Files under ``root`` whose name starts with ``prefix + '_'`` and whose
    lower-cased name ends with one of ``extensions``; optionally only the
    newest of each folder (greatest modification time, then path)."""
    path = F.col("path")
    cond = path.startswith(root)
    if prefix is not None:
        cond = cond & file_name(path).startswith(prefix + "_")
    if extensions:
        lowered = F.lower(file_name(path))
        ext = None
        for e in extensions:
            part = lowered.endswith(e)
            ext = part if ext is None else ext | part
        cond = cond & ext
    files = landed.filter(cond)
    if newest_per_folder:
        # Decide on metadata only (partial aggregation per folder), then keep
        # the chosen paths: file contents never gather by folder.
        newest = (files.groupBy(folder(path).alias("_folder"))
                  .agg(F.max_by("path", F.struct("modification_time", "path")).alias("path"))
                  .select("path"))
        files = files.join(newest, "path", "left_semi")
    return files


def _timestamp(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _decode_one(content: bytes, name: str, mode: str, columns: list[str]
                ) -> Iterator[list[str | None]]:
    if mode == UNSUPPORTED:
        raise FileError(f"unsupported file type: {name}")
    if mode == CSV:
        if not content:
            raise FileError("empty file")
        header, rows = parse_csv(decode_text(content))
        return align(header, rows, columns)
    lowered = name.lower()
    if not (lowered.endswith(".xlsx") or lowered.endswith(".xlsm")):
        raise FileError(f"unsupported file type: {name}")
    sheets = read_workbook(content)
    if not sheets:
        raise FileError("workbook without sheets")
    if mode == ALL_SHEETS:
        # Check every sheet's header before any row goes out.
        parts = [align(rows[0], rows[1:], columns, {"program_name": sheet_name})
                 for sheet_name, rows in sheets if rows]
        return itertools.chain.from_iterable(parts)
    chosen = sheets[0]
    if mode == DATA_SHEET:
        chosen = next((s for s in sheets if s[0] == "Data"), sheets[0])
    rows = chosen[1]
    if not rows:
        return iter(())
    return align(rows[0], rows[1:], columns)


# Decoded rows handed back to Spark per Arrow batch, so a large file never
# becomes one huge frame.
ROWS_PER_CHUNK = 20000


def _decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decode each file; data rows go out in chunks, then one status row.

    A file that fails halfway may already have sent rows; they are dropped
    in Spark, which keeps only rows of files whose status is SUCCESS.
    """
    names = [f.name for f in DECODED_SCHEMA.fields]
    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            started = _now()
            clock = time.perf_counter()
            name = rec.path.rsplit("/", 1)[-1]
            columns = specs.BY_TABLE[rec.table].names
            count = 0
            try:
                rows = _decode_one(bytes(rec.content) if rec.content is not None else b"",
                                   name, rec.mode, columns)
                while True:
                    chunk = list(itertools.islice(rows, ROWS_PER_CHUNK))
                    if not chunk:
                        break
                    count += len(chunk)
                    yield pd.DataFrame(
                        [("row", rec.path, rec.modification_time, name, rec.table, r,
                          None, None, None, None, None) for r in chunk], columns=names)
                status, error = "SUCCESS", None
            except Exception as exc:  # one bad file must not stop the others
                status, count = "FAILED", 0
                error = str(exc) or type(exc).__name__
            seconds = round(time.perf_counter() - clock, 2)
            yield pd.DataFrame([("status", rec.path, rec.modification_time, name, rec.table,
                                 None, status, error, count, seconds, started)], columns=names)


def _route(files: DataFrame) -> DataFrame:
    """Add the raw table and the read mode of each file from its prefix."""
    table = None
    mode = None
    name = F.lower(file_name(F.col("path")))
    workbook = name.endswith(".xlsx") | name.endswith(".xlsm")
    for prefix, spec in PREFIX_ROUTES.items():
        hit = prefix_of(F.col("path")) == prefix
        table = F.when(hit, spec.table) if table is None else table.when(hit, spec.table)
        sheet = ALL_SHEETS if spec is specs.PROMOTIONS else FIRST_SHEET
        pick = F.when(workbook, sheet).when(name.endswith(".csv"), CSV).otherwise(UNSUPPORTED)
        mode = F.when(hit, pick) if mode is None else mode.when(hit, pick)
    return files.withColumn("table", table).withColumn("mode", mode).filter(
        F.col("table").isNotNull())


class Ingestor:
    """Loads landed files into a warehouse's raw tables under one batch."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, batch_id: str,
                 loaded_at: dt.datetime, platform: str = PLATFORM,
                 files_per_batch: int = 16):
        self.spark = spark
        self.warehouse = warehouse
        self.batch_id = batch_id
        self.loaded_at = loaded_at
        self.platform = platform
        self.files_per_batch = files_per_batch

    # Reading the committed state.

    def _stored(self, table: str, schema: T.StructType, batch_id: str | None) -> DataFrame:
        """Rows of a raw table; those of one batch come from its own folder alone."""
        stored = self.warehouse.read_or_empty(
            "raw", table, T.StructType([*schema.fields, T.StructField("_load", T.StringType())]))
        if batch_id is not None:
            stored = stored.filter(F.col("_load") == batch_id)
        return stored.select(*schema.fieldNames())

    def log(self, batch_id: str | None = None) -> DataFrame:
        return self._stored(LOG, STORED_LOG_SCHEMA, batch_id)

    def audit(self) -> DataFrame:
        """The audit rows of this batch, in the log's public columns."""
        return (self.log(self.batch_id)
                .select(*[f.name for f in INGEST_LOG_SCHEMA.fields]))

    def committed(self, spec: RawSpec, batch_id: str | None = None) -> DataFrame:
        """Raw rows of ``spec`` whose file the log marks SUCCESS, of all batches or one."""
        raw = self._stored(spec.table, spec.raw_schema(), batch_id)
        ok = (self.log(batch_id).filter(F.col("status") == "SUCCESS")
              .select(F.col("batch_id").alias("_batch_id"),
                      F.col("source_file").alias("_source_file")).distinct())
        return raw.join(ok, ["_batch_id", "_source_file"], "left_semi").select(
            *spec.raw_schema().fieldNames())

    def batch_rows(self, spec: RawSpec) -> DataFrame:
        return self.committed(spec, self.batch_id)

    # Loading.

    def _spread(self, files: DataFrame) -> DataFrame:
        """Deal files to tasks by path: decoding costs far more than moving the
        bytes, and a scan packs many small files into one task."""
        return files.repartition("path")

    def _decode(self, routed: DataFrame) -> DataFrame:
        files = routed.select("path", "modification_time", "content", "table", "mode")
        return self._spread(files).mapInPandas(_decode_partition, DECODED_SCHEMA)

    def _stage(self, decoded: DataFrame, kind: str, parts: tuple[str, ...] = ("kind",)) -> DataFrame:
        """Write the decoded files once to the batch's landing folder, split by ``parts``."""
        tag = f"{kind}-{uuid.uuid4().hex[:8]}"
        path = f"{self.warehouse.root}/_landing/{self.batch_id}/{tag}"
        key = "spark.sql.execution.arrow.maxRecordsPerBatch"
        previous = self.spark.conf.get(key, None)
        # Files can be large: hand them to Python a few at a time.
        self.spark.conf.set(key, str(self.files_per_batch))
        try:
            decoded.write.mode("overwrite").partitionBy(*parts).parquet(path)
        finally:
            if previous is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, previous)
        return self.spark.read.schema(decoded.schema).parquet(path)

    def _log_rows(self, staged: DataFrame, table_col: Column) -> DataFrame:
        return staged.filter(F.col("kind") == "status").select(
            F.lit(self.batch_id).alias("batch_id"), table_col.alias("source_name"),
            F.col("source_file"), F.lit(self.platform).alias("source_platform"),
            F.col("rows_loaded").cast("int"), F.col("status"), F.col("error_message"),
            F.col("duration_sec").cast(T.DecimalType(10, 2)).alias("duration_sec"),
            F.col("started_at"), F.col("path").alias("source_path"),
            F.col("modification_time").alias("file_modified_at"))

    def load(self, routed: DataFrame) -> DataFrame:
        """Decode and append routed files (columns path, modification_time,
        content, table, mode); return this batch's audit rows."""
        staged = self._stage(self._decode(routed), "files", ("kind", "table"))
        succeeded = staged.filter((F.col("kind") == "status")
                                  & (F.col("status") == "SUCCESS")).select("path")
        decoded = (staged.filter(F.col("kind") == "row")
                   .join(succeeded, "path", "left_semi"))
        tables = [r.table for r in decoded.select("table").distinct().collect()]
        # at most the ten raw tables
        for table in tables:
            spec = specs.BY_TABLE[table]
            rows = decoded.filter(F.col("table") == table)
            cells = [F.col("cells")[i].alias(name) for i, name in enumerate(spec.names)]
            out = rows.select(*cells, F.col("source_file").alias("_source_file"),
                              F.lit(self.platform).alias("_source_platform"),
                              _timestamp(self.loaded_at).alias("_ingested_at"),
                              F.lit(self.batch_id).alias("_batch_id"))
            self.warehouse.write_batch(out, "raw", table, self.batch_id)
        self.warehouse.write_batch(self._log_rows(staged, F.col("table")), "raw", LOG,
                                   self.batch_id)
        return self.audit()

    def load_source(self, landed: DataFrame, spec: RawSpec, mode: str,
                    extensions: tuple[str, ...], newest_per_folder: bool) -> DataFrame:
        """Load one source's files; return this batch's committed rows of it."""
        prefix = next(p for p, s in PREFIX_ROUTES.items() if s is spec)
        files = select_files(landed, INBOX, prefix, extensions, newest_per_folder)
        routed = files.withColumn("table", F.lit(spec.table)).withColumn("mode", F.lit(mode))
        self.load(routed)
        return self.batch_rows(spec)

    def load_inbox(self, landed: DataFrame, only_new: bool = False) -> DataFrame:
        """Route every inbox file by prefix and load it; return the audit rows.

        With ``only_new``, files already loaded successfully by any batch
        (same path and modification time) are left out, so a stopped run can
        be resumed with a new batch id without duplicating rows.
        """
        self.warehouse.init_layers((LOG, ARCHIVE, REGISTRY))
        routed = _route(select_files(landed, INBOX))
        if only_new:
            done = (self.log().filter(F.col("status") == "SUCCESS")
                    .select(F.col("source_path").alias("path"),
                            F.col("file_modified_at").alias("modification_time")))
            routed = routed.join(done, ["path", "modification_time"], "left_anti")
        return self.load(routed)

    # Wide target workbooks.

    def load_wide_targets(self, landed: DataFrame) -> DataFrame:
        """Archive wide target workbooks as long rows; return this batch's rows.

        Executors only read the sheets; labelling, the total-row filter and
        the unpivot of T1..T12 are Spark expressions over the decoded rows.
        """
        self.warehouse.init_layers((LOG, ARCHIVE, REGISTRY))
        files = select_files(landed, TARGETS, None, (".xlsx",))
        decoded = (self._spread(files.select("path", "modification_time", "content"))
                   .mapInPandas(_decode_wide_partition, WIDE_SCHEMA))
        staged = self._stage(decoded, "targets")
        sheets = (staged.filter(F.col("kind") == "sheet")
                  .select("path", "source_file", "sheet_index", "sheet_name",
                          F.when(F.col("sheets") == 1, version_label_of(F.col("source_file")))
                           .otherwise(F.col("sheet_name")).alias("version_label"),
                          F.col("cells").alias("header")))
        rows = staged.filter(F.col("kind") == "row").select("path", "sheet_index", "cells")
        long_rows = unpivot_months(rows.join(sheets, ["path", "sheet_index"]))
        stamp = [_timestamp(self.loaded_at).alias("_ingested_at"),
                 F.lit(self.batch_id).alias("_batch_id")]
        self.warehouse.write_batch(
            long_rows.select("version_label", "employee_code", "month_col", "target_value",
                             "source_file", "sheet_name", *stamp),
            "raw", ARCHIVE, self.batch_id)
        self.warehouse.write_batch(
            sheets.select("version_label", "source_file", "sheet_name", "sheet_index", *stamp),
            "raw", REGISTRY, self.batch_id)
        per_file = long_rows.groupBy("path").agg(F.count(F.lit(1)).alias("_rows"))
        status = (staged.filter(F.col("kind") == "status").join(per_file, "path", "left")
                  .withColumn("rows_loaded",
                              F.when(F.col("status") == "SUCCESS",
                                     F.coalesce(F.col("_rows"), F.lit(0)))
                               .otherwise(F.lit(0)).cast("int")))
        self.warehouse.write_batch(self._log_rows(status, F.lit(ARCHIVE)), "raw", LOG,
                                   self.batch_id)
        return self.archive_rows()

    def _committed_archive(self, table: str, schema: T.StructType) -> DataFrame:
        stored = self.warehouse.read_or_empty("raw", table, schema).select(
            *schema.fieldNames())
        ok = (self.log().filter((F.col("status") == "SUCCESS")
                                & (F.col("source_name") == ARCHIVE))
              .select(F.col("batch_id").alias("_batch_id"),
                      F.col("source_file")).distinct())
        return stored.join(ok, ["_batch_id", "source_file"], "left_semi")

    def archive_rows(self) -> DataFrame:
        rows = self._committed_archive(ARCHIVE, ARCHIVE_STORED_SCHEMA)
        return rows.filter(F.col("_batch_id") == self.batch_id).select(
            "version_label", "employee_code", "month_col", "target_value", "source_file",
            "sheet_name")

    def registry_rows(self) -> DataFrame:
        rows = self._committed_archive(REGISTRY, REGISTRY_STORED_SCHEMA)
        return rows.filter(F.col("_batch_id") == self.batch_id)


ARCHIVE_STORED_SCHEMA = T.StructType([
    *specs.TARGET_ARCHIVE_SCHEMA.fields,
    T.StructField("_ingested_at", T.TimestampNTZType()),
    T.StructField("_batch_id", T.StringType()),
])
REGISTRY_STORED_SCHEMA = T.StructType([
    T.StructField("version_label", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("_ingested_at", T.TimestampNTZType()),
    T.StructField("_batch_id", T.StringType()),
])


# Version labels searched in file names, first match wins; the last is also
# the default.
VERSION_LABELS = ("v3", "v2", "v1")


def version_label_of(name: Column, labels: tuple[str, ...] = VERSION_LABELS) -> Column:
    """The first of ``labels`` contained in the lower-cased name, else the last
    label (with the defaults, 'v10' reads as 'v1')."""
    lowered = F.lower(name)
    label = F.lit(labels[-1])
    for candidate in reversed(labels[:-1]):
        label = F.when(lowered.contains(candidate), candidate).otherwise(label)
    return label


def is_total_row(cells: Column, markers: tuple[str, ...] = TOTAL_MARKERS,
                 ignore_case: bool = False) -> Column:
    """True when any cell, stripped of surrounding white space, is a total
    marker; exact by default, or ignoring case when asked."""
    def matches(c: Column) -> Column:
        stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
        if ignore_case:
            return F.lower(stripped).isin(*[m.lower() for m in markers])
        return stripped.isin(*markers)

    return F.coalesce(F.exists(cells, matches), F.lit(False))


def unpivot_months(rows: DataFrame) -> DataFrame:
    """One long row per present month column T1..T12 of every non-total row.

    ``rows`` holds each data row's ``cells`` with its sheet's ``header``;
    empty month cells stay as NULL values.
    """
    kept = rows.filter(~is_total_row(F.col("cells")))
    code_at = F.array_position(F.col("header"), "employee_code").cast("int")
    with_code = kept.withColumn(
        "employee_code", F.when(code_at > 0, F.try_element_at("cells", code_at)))
    months = with_code.select("*", F.posexplode("header").alias("_pos", "month_col"))
    return (months.filter(F.col("month_col").isin(*MONTH_COLUMNS))
                  .withColumn("target_value",
                              F.try_element_at("cells", (F.col("_pos") + 1).cast("int"))))


def _decode_wide_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.name for f in WIDE_SCHEMA.fields]
    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            started = _now()
            clock = time.perf_counter()
            name = rec.path.rsplit("/", 1)[-1]
            out = []
            try:
                sheets = read_workbook(bytes(rec.content) if rec.content is not None else b"")
                for index, (sheet, rows) in enumerate(sheets):
                    header = rows[0] if rows else []
                    out.append(("sheet", rec.path, rec.modification_time, name, index, sheet,
                                len(sheets), header, None, None, None, None, None))
                    for row in rows[1:]:
                        out.append(("row", rec.path, rec.modification_time, name, index, sheet,
                                    len(sheets), row, None, None, None, None, None))
                status, error = "SUCCESS", None
            except Exception as exc:  # one bad file must not stop the others
                out, status = [], "FAILED"
                error = str(exc) or type(exc).__name__
            seconds = round(time.perf_counter() - clock, 2)
            out.append(("status", rec.path, rec.modification_time, name, None, None, None,
                        None, status, error, 0, seconds, started))
            yield pd.DataFrame(out, columns=names)


def source_coverage(spark: SparkSession, audit: DataFrame) -> DataFrame:
    """Per raw table of the ten routes, including routes without files."""
    routes = spark.createDataFrame([(s.table,) for s in PREFIX_ROUTES.values()],
                                   "source_name string")
    counts = audit.groupBy("source_name").agg(
        F.count_if(F.col("status") == "SUCCESS").alias("success_files"),
        F.count_if(F.col("status") == "FAILED").alias("failed_files"),
        F.sum(F.when(F.col("status") == "SUCCESS", F.col("rows_loaded"))).alias("rows"))
    joined = routes.join(counts, "source_name", "left")
    return joined.select(
        "source_name",
        F.coalesce(F.col("success_files"), F.lit(0)).cast("long").alias("success_files"),
        F.coalesce(F.col("failed_files"), F.lit(0)).cast("long").alias("failed_files"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows_loaded"),
        (F.coalesce(F.col("success_files"), F.lit(0)) > 0).alias("has_success"))


def archive_summary(archive: DataFrame, registry: DataFrame) -> DataFrame:
    """Per version label of the registry: files, sheets, long rows, employees, empties."""
    sheets = registry.groupBy("version_label").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("sheets"))
    rows = archive.groupBy("version_label").agg(
        F.count(F.lit(1)).alias("long_rows"),
        F.count_distinct("employee_code").alias("employees"),
        F.count_if(F.col("target_value").isNull()).alias("empty_values"))
    joined = sheets.join(rows, "version_label", "left")
    return joined.select(
        "version_label", F.col("files").cast("long"), F.col("sheets").cast("long"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("long_rows", "employees", "empty_values")])


#: Every table that loads fill, with its columns as stored.
STORED_SCHEMAS = {**{spec.table: spec.raw_schema() for spec in PREFIX_ROUTES.values()},
                  LOG: STORED_LOG_SCHEMA, ARCHIVE: ARCHIVE_STORED_SCHEMA, REGISTRY: REGISTRY_STORED_SCHEMA}


def reconcile_landed_rows(log: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and file name: the rows that the load log reports and those really there.

    ``tables`` holds the raw tables and the target archive by name.  Files known to only one
    side have a row as well.
    """
    logged = log.groupBy(F.col("source_name").alias("table_name"), "source_file").agg(
        F.count(F.lit(1)).alias("loads"), F.count_if(F.col("status") == "FAILED").alias("failed_loads"),
        F.sum(F.col("rows_loaded").cast("long")).alias("logged_rows"))
    landed = reduce(DataFrame.unionAll, [
        rows.groupBy(F.col("source_file" if name == ARCHIVE else "_source_file").alias("source_file"))
        .agg(F.count(F.lit(1)).alias("landed_rows")).select(F.lit(name).alias("table_name"), "*")
        for name, rows in tables.items()])
    counts = ["loads", "failed_loads", "logged_rows", "landed_rows"]
    return (logged.join(landed, ["table_name", "source_file"], "full").fillna(0, counts)
            .select("table_name", "source_file", *counts,
                    (F.col("logged_rows") == F.col("landed_rows")).alias("matches")))
