"""Ingestion from a file drop built in the test (all file contents are made up)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans.warehouse import Warehouse
from tallyspark.sources import ingest, specs
from tallyspark.sources.files import number_text
from tests.workbooks import workbook

T0 = dt.datetime(2025, 1, 1)
LOADED = dt.datetime(2026, 1, 2, 3, 4, 5)

CUSTOMER_HEADER = ",".join(specs.CUSTOMERS.names)


def landed(spark, files):
    rows = [(path, T0 + dt.timedelta(minutes=i), len(content), bytearray(content))
            for i, (path, content) in enumerate(files)]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp_ntz, length long, content binary")


def fresh(spark, batch="b1"):
    return ingest.Ingestor(spark, Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), batch,
                           LOADED)


def customer_csv(name="Đà shop", phone="0901", order=None):
    names = order or specs.CUSTOMERS.names
    values = {n: "" for n in specs.CUSTOMERS.names}
    values.update(customer_id="C1", customer_name=name, phone=phone, channel="GT")
    return (",".join(names) + "\n" + ",".join(values[n] for n in names) + "\n")


def test_encodings_give_identical_rows(spark):
    text = customer_csv()
    files = [("inbox/a/SRC03_utf8.csv", text.encode("utf-8")),
             ("inbox/b/SRC03_bom.csv", b"\xef\xbb\xbf" + text.encode("utf-8")),
             ("inbox/c/SRC03_win.csv", text.encode("cp1258"))]
    rows = fresh(spark).load_source(landed(spark, files), specs.CUSTOMERS, ingest.CSV,
                                    (".csv",), True).collect()
    assert len(rows) == 3
    assert {r.customer_name for r in rows} == {"Đà shop"}
    assert {r.customer_id for r in rows} == {"C1"}
    assert all(r._ingested_at == LOADED and r._batch_id == "b1" for r in rows)


def test_columns_align_by_name_and_quotes_survive(spark):
    order = list(reversed(specs.CUSTOMERS.names))
    quoted = ('customer_id,address,phone\n'
              'C2,"12 Lê Lợi, ""Q1""\nHCM",0901\n')
    files = [("inbox/a/SRC01_x.csv", b""),
             ("inbox/a/SRC03_rev.csv", customer_csv(order=order).encode()),
             ("inbox/b/SRC03_q.csv", quoted.encode())]
    out = fresh(spark).load_source(landed(spark, files), specs.CUSTOMERS, ingest.CSV,
                                   (".csv",), True)
    rows = {r.customer_id: r for r in out.collect()}
    assert rows["C1"].channel == "GT" and rows["C1"].phone == "0901"
    assert rows["C2"].address == '12 Lê Lợi, "Q1"\nHCM'
    assert rows["C2"].phone == "0901" and rows["C2"].customer_name is None


def test_routing_skips_unmapped_and_logs_failures(spark):
    files = [("inbox/x/SRC03_a.csv", customer_csv().encode()),
             ("inbox/x/SRC99_a.csv", b"a,b\n1,2\n"),
             ("inbox/x/_tmp_SRC03.csv", b"x"),
             ("inbox/x/SRC07_a.xlsx", b"not a zip"),
             ("inbox/x/SRC03_bad.csv", b"customer_id,unknown\nC9,1\n"),
             ("inbox/x/SRC03_notes.txt", b"customer_id\nC8\n")]
    loader = fresh(spark)
    audit = {r.source_file: r for r in loader.load_inbox(landed(spark, files)).collect()}
    assert set(audit) == {"SRC03_a.csv", "SRC07_a.xlsx", "SRC03_bad.csv", "SRC03_notes.txt"}
    assert audit["SRC03_notes.txt"].status == "FAILED"
    assert audit["SRC03_a.csv"].status == "SUCCESS" and audit["SRC03_a.csv"].rows_loaded == 1
    assert audit["SRC07_a.xlsx"].status == "FAILED" and audit["SRC07_a.xlsx"].rows_loaded == 0
    assert audit["SRC07_a.xlsx"].error_message
    assert audit["SRC03_bad.csv"].status == "FAILED"
    assert loader.committed(specs.CUSTOMERS).count() == 1


def test_product_sheet_choice_and_promotion_sheets(spark):
    header = specs.PRODUCTS.names
    data = workbook([("Notes", [["note"], ["x"]]),
                     ("Data", [header, ["P1", "Milk"] + [None] * 3 + [12500.0, 9000, None,
                                                                     "active", "2024-01-02"]])])
    other = workbook([("Sheet1", [header, ["P2", "Tea"]])])
    files = [("inbox/s/SRC04_new.xlsm", data), ("inbox/t/SRC04_old.xlsm", other)]
    rows = {r.product_id: r for r in fresh(spark).load_source(
        landed(spark, files), specs.PRODUCTS, ingest.DATA_SHEET, (".xlsm",), True).collect()}
    assert set(rows) == {"P1", "P2"}
    assert rows["P1"].unit_price == "12500" and rows["P1"].cost_price == "9000"
    assert rows["P1"].weight_gram is None

    promo = specs.PROMOTIONS.names[:2] + ["program_name"]
    book = workbook([("Tet", [promo, ["K1", "Tet sale", "old"]]),
                     ("Summer", [promo[:2], ["K2", "Summer sale"], ["K1", "Tet sale"]])])
    out = fresh(spark).load_source(landed(spark, [("inbox/p/SRC10_p.xlsx", book)]),
                                   specs.PROMOTIONS, ingest.ALL_SHEETS, (".xlsx",), True)
    got = sorted((r.promotion_id, r.program_name) for r in out.collect())
    assert got == [("K1", "Summer"), ("K1", "Tet"), ("K2", "Summer")]


def test_wide_targets_labels_totals_and_registry(spark):
    rows = [["employee_code", "T1", "T2"], ["E1", 10, None], [" Tổng ", 10, 0],
            ["total", 1, 2]]
    files = [("targets/a/plan_V2.xlsx", workbook([("S", rows)])),
             ("targets/a/plan_v10.xlsx", workbook([("S", [["employee_code", "T1"],
                                                          ["E2", 5]])])),
             ("targets/a/plan.xlsx", workbook([("S", [["employee_code", "T3"]])])),
             ("targets/a/multi.xlsx", workbook([("A", [["employee_code", "T1"], ["E3", 1]]),
                                                ("B", [["note"], ["x"]])])),
             ("targets/a/broken.xlsx", b"PK no")]
    loader = fresh(spark)
    archive = loader.load_wide_targets(landed(spark, files))
    got = sorted((r.version_label, r.employee_code, r.month_col, r.target_value)
                 for r in archive.collect())
    assert got == [("A", "E3", "T1", "1"), ("v1", "E2", "T1", "5"),
                   ("v2", "E1", "T1", "10"), ("v2", "E1", "T2", None),
                   ("v2", "total", "T1", "1"), ("v2", "total", "T2", "2")]
    registry = sorted((r.source_file, r.sheet_name, r.version_label)
                      for r in loader.registry_rows().collect())
    assert ("multi.xlsx", "B", "B") in registry and ("plan.xlsx", "S", "v1") in registry
    summary = {r.version_label: r for r in ingest.archive_summary(
        archive, loader.registry_rows()).collect()}
    assert summary["B"].long_rows == 0 and summary["B"].sheets == 1
    assert summary["v1"].files == 2 and summary["v2"].empty_values == 1
    audit = {r.source_file: r for r in loader.audit().collect()}
    assert audit["broken.xlsx"].status == "FAILED"
    assert audit["plan_V2.xlsx"].rows_loaded == 4


def test_replay_and_resume_never_duplicate(spark):
    files = landed(spark, [("inbox/x/SRC03_a.csv", customer_csv().encode()),
                           ("inbox/x/SRC09_r.csv", b"return_id,status\nR1,open\n")])
    loader = fresh(spark, "first")
    loader.load_inbox(files)
    loader.load_inbox(files)  # replaying the batch loads nothing new
    assert loader.committed(specs.CUSTOMERS).count() == 1
    # A stopped run: rows written, audit never written.  They stay invisible,
    # and a resumed run under a new batch loads the file once.
    stopped = ingest.Ingestor(spark, loader.warehouse, "stopped", LOADED)
    orphan = loader.committed(specs.RETURNS).withColumn("_batch_id", F.lit("stopped"))
    loader.warehouse.write_batch(orphan, "raw", "return_transactions", "stopped")
    assert stopped.committed(specs.RETURNS).count() == 1
    resumed = ingest.Ingestor(spark, loader.warehouse, "resumed", LOADED)
    audit = resumed.load_inbox(files, only_new=True)
    assert audit.count() == 0
    assert resumed.committed(specs.RETURNS).count() == 1


@pytest.mark.parametrize("value,text", [("93857400", "93857400"), ("7.5", "7.5"),
                                        ("45292.0", "45292"), ("0.1", "0.1"),
                                        ("1e-05", "0.00001"), ("12345678901234567890", "12345678901234567000")])
def test_number_text(value, text):
    assert number_text(value) == text


def test_file_failing_halfway_lands_nothing(spark):
    good = customer_csv()
    broken = good + "C7,x,,,,,,,,,,,extra\n"  # made up: one record too wide, after a good one
    files = [("inbox/a/SRC03_good.csv", good.encode()),
             ("inbox/b/SRC03_broken.csv", broken.encode())]
    loader = fresh(spark)
    audit = {r.source_file: r for r in loader.load_inbox(landed(spark, files)).collect()}
    assert audit["SRC03_broken.csv"].status == "FAILED"
    assert audit["SRC03_broken.csv"].rows_loaded == 0
    stored = loader.warehouse.read("raw", "customer_master")
    assert stored.filter(F.col("_source_file") == "SRC03_broken.csv").count() == 0
    assert stored.count() == 1


def test_drop_folder_reads_like_the_landed_table(spark):
    folder = tempfile.mkdtemp(prefix="drop-")
    os.makedirs(os.path.join(folder, "inbox", "a"))
    with open(os.path.join(folder, "inbox", "a", "SRC03_x.csv"), "wb") as handle:
        handle.write(customer_csv().encode())
    open(os.path.join(folder, "inbox", "a", "SRC03_empty.csv"), "wb").close()
    files = ingest.read_drop(spark, folder)
    assert sorted(r.path for r in files.collect()) == ["inbox/a/SRC03_empty.csv",
                                                      "inbox/a/SRC03_x.csv"]
    audit = sorted((r.source_file, r.status, r.rows_loaded)
                   for r in fresh(spark).load_inbox(files).collect())
    assert audit == [("SRC03_empty.csv", "FAILED", 0), ("SRC03_x.csv", "SUCCESS", 1)]


def test_total_markers_and_labels_are_options(spark):
    df = spark.createDataFrame([(["E1", " total "],), (["E2", "5"],), ([None, "TONG"],)],
                               "cells array<string>")
    exact = [r.t for r in df.select(ingest.is_total_row(F.col("cells")).alias("t")).collect()]
    loose = [r.t for r in df.select(
        ingest.is_total_row(F.col("cells"), ignore_case=True).alias("t")).collect()]
    assert exact == [False, False, True] and loose == [True, False, True]
    names = spark.createDataFrame([("plan_V2.xlsx",), ("plan_v10.xlsx",), ("plan.xlsx",)],
                                  "n string")
    default = [r.v for r in names.select(ingest.version_label_of(F.col("n")).alias("v"))
               .collect()]
    wider = [r.v for r in names.select(ingest.version_label_of(
        F.col("n"), ("v10", "v3", "v2", "v1")).alias("v")).collect()]
    assert default == ["v2", "v1", "v1"] and wider == ["v2", "v10", "v1"]


def test_long_cells_load(spark):
    files = landed(spark, [("inbox/a/SRC03_long.csv", customer_csv(name="x" * 200_000).encode())])
    assert [r.status for r in fresh(spark).load_inbox(files).collect()] == ["SUCCESS"]


def test_rows_without_a_value_are_skipped():
    from tallyspark.sources.files import read_workbook

    sheets = read_workbook(workbook([("Data", [["a", "b"], ["", ""], ["1", "2"]])]))
    assert sheets[0][1] == [["a", "b"], ["1", "2"]]


def test_every_run_keeps_what_earlier_runs_loaded(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    first = [("inbox/a/SRC03_1.csv", customer_csv().encode())]
    later = [*first, ("inbox/b/SRC03_2.csv", customer_csv(name="Second").encode())]
    for files, loaded in ((first, 1), (first, 0), (later, 1)):
        landed(spark, files).write.mode("overwrite").parquet(f"{folder}/landed_files.parquet")
        assert jobs.incremental_inbox_load(spark, folder).count() == loaded
    stored = jobs.ingestor(spark, folder, "incremental").committed(specs.CUSTOMERS)
    assert {r.customer_name for r in stored.collect()} == {"Đà shop", "Second"}
    given = jobs.ingest_customer_file(spark, folder, batch_id="mine", loaded_at=LOADED).first()
    assert (given._batch_id, given._ingested_at) == ("mine", LOADED)


def test_file_stream_loads_each_file_once_and_logs_empty_ones(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    header = ",".join(specs.SALES.names)
    line = ",".join(["O1", "2025-01-02"] + [""] * (len(specs.SALES.names) - 2))
    files = [("inbox/a/SRC01_1.csv", f"{header}\n{line}\n".encode()), ("inbox/a/SRC01_2.csv", b"")]
    for expected in (1, 1, 2):
        if expected == 2:
            files = [("inbox/b/SRC01_3.csv", files[0][1])]
        if expected == 2 or not os.path.exists(f"{folder}/landed_files.parquet"):
            landed(spark, files).write.mode("append").parquet(f"{folder}/landed_files.parquet")
        assert jobs.streaming_sales_file_ingest(spark, folder).count() == expected
    log = ingest.Ingestor(spark, jobs.warehouse_for(spark, folder, "stream-files"), "", LOADED).log()
    assert sorted((r.source_file, r.status) for r in log.collect()) == [
        ("SRC01_1.csv", "SUCCESS"), ("SRC01_2.csv", "FAILED"), ("SRC01_3.csv", "SUCCESS")]


def test_landed_files_reach_the_mart(spark):
    """One salesperson sells 30 and 12 in January against a target of 84."""
    folder = tempfile.mkdtemp(prefix="raw-")

    def csv(spec, *rows):
        lines = [",".join(str(row.get(c, "")) for c in spec.names) for row in rows]
        return "\n".join([",".join(spec.names), *lines, ""]).encode()

    sale = {"order_id": "O1", "order_date": "2025-01-02", "product_id": "P1", "employee_id": "E1",
            "net_amount": 30}
    target = {"employee_id": "E1", "year": 2025, "month": 1, "target_revenue": 84,
              "effective_from": "2025-01-01"}
    files = [("inbox/a/SRC01_1.csv", csv(specs.SALES, sale, sale | {"product_id": "P2", "net_amount": 12})),
             ("inbox/b/SRC02_1.csv", csv(specs.TARGET_PLAN, target))]
    landed(spark, files).write.parquet(f"{folder}/landed_files.parquet")
    for _ in range(2):
        row = jobs.file_drop_to_sales_mart(spark, folder).first()
        assert (row.employee_id, row.actual_sales, row.target_revenue, row.achievement_pct) == (
            "E1", 42, 84, 50)
