"""Loads, audit log, report builds, publishing and the monthly job."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import sample_dirs
from tillroll import schemas
from tillroll.jobs import audit, loads, mart
from tillroll.operators import storage
from tillroll.sources.tables import read_retail, read_table

SOURCE = sample_dirs()[0]


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_full_is_idempotent_and_atomic(spark, scratch_dir):
    target = os.path.join(scratch_dir, "stores")
    src = read_table(spark, SOURCE, "stores")
    n1 = loads.load_full(spark, src, target, "stores")
    n2 = loads.load_full(spark, src, target, "stores")
    stored = loads.read_stored(spark, target, "stores")
    assert n1 == n2 == stored.count() == src.count()
    assert stored.where(F.col("plant").endswith(" ")).count() == 0
    # A code wider than ten characters after trimming fails the load...
    bad = src.withColumn("plant", F.concat(F.col("plant"), F.lit("TOO-LONG-CODE")))
    with pytest.raises(Exception):
        loads.load_full(spark, bad, target, "stores")
    # ...and the previous contents stay.
    assert loads.read_stored(spark, target, "stores").count() == n1


def test_load_range_appends_both_text_forms(spark, scratch_dir):
    target = os.path.join(scratch_dir, "bills_head")
    src = read_table(spark, SOURCE, "bills_head")
    added = loads.load_range(spark, src, target, "bills_head", "20210101", "2021-01-31")
    expected = src.where(F.col("calday").between(dt.date(2021, 1, 1), dt.date(2021, 1, 31))).count()
    assert added == expected
    again = loads.load_range(spark, src, target, "bills_head", "2021-01-31", "20210131")
    one_day = src.where(F.col("calday") == dt.date(2021, 1, 31)).count()
    assert again == one_day
    assert loads.read_stored(spark, target, "bills_head").count() == expected + one_day
    assert loads.load_range(spark, src, target, "bills_head", "20210201", "20210101") == 0


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_registered_lookup_load_binds_by_position(spark, scratch_dir, kind):
    """The source's own column names do not matter."""
    rows = [("M001", "First"), ("M002", "Second")]
    path = f"{scratch_dir}/stores.{kind}"
    if kind == "csv":
        os.makedirs(scratch_dir, exist_ok=True)
        with open(path, "w") as file:
            file.write("code;TXT\n" + "".join(f"{a};{b}\n" for a, b in rows))
    else:
        spark.createDataFrame(rows, "code string, TXT string").write.parquet(path)
    got = loads.run_load_full_stores(spark, scratch_dir)
    assert got.columns == ["plant", "plant_txt"] and sorted(map(tuple, got.collect())) == rows


def test_replace_range_is_restart_safe(spark, scratch_dir):
    sources = {t: read_table(spark, SOURCE, t) for t in schemas.FACT_DATE_COLUMNS}
    start, end = dt.date(2021, 1, 10), dt.date(2021, 2, 5)
    loads.replace_range(spark, sources, scratch_dir, start, end)
    first = {t: _sorted_rows(loads.read_stored(spark, f"{scratch_dir}/{t}", t)) for t in sources}
    loads.replace_range(spark, sources, scratch_dir, start, end)
    second = {t: _sorted_rows(loads.read_stored(spark, f"{scratch_dir}/{t}", t)) for t in sources}
    assert first == second
    expected = sources["bills_item"].where(F.col("calday").between(start, end)).count()
    assert len(first["bills_item"]) == expected
    # Replacing part of the range from an empty source empties just that part.
    empty = {t: df.limit(0) for t, df in sources.items()}
    loads.replace_range(spark, empty, scratch_dir, dt.date(2021, 1, 10), dt.date(2021, 1, 31))
    left = loads.read_stored(spark, f"{scratch_dir}/bills_item", "bills_item")
    assert left.count() == sources["bills_item"].where(
        F.col("calday").between(dt.date(2021, 2, 1), end)).count()


def test_single_month_is_written_without_sorting(spark, scratch_dir, monkeypatch):
    def partitioned(*_):
        raise AssertionError("a partitioned write sorts the rows by part")

    monkeypatch.setattr(type(spark.range(1).write), "partitionBy", partitioned)
    items, schema = read_table(spark, SOURCE, "bills_item"), schemas.TABLES["bills_item"]
    march = dt.date(2021, 3, 1), dt.date(2021, 3, 31)
    for _ in range(2):
        rows = storage.replace_months(spark, items, scratch_dir, "calday", *march, schema)
        stored = _sorted_rows(storage.read_current(spark, scratch_dir, schema).select("billnum", F.hash("*")))
        assert stored == _sorted_rows(items.where(F.col("calday").between(*march)).select("billnum", F.hash("*")))
        assert rows == {"2021-03-01": len(stored)}


def test_audit_log_rules(spark, scratch_dir):
    log_dir = os.path.join(scratch_dir, "logs")
    # Made-up log messages for the test.
    msgs = spark.createDataFrame([("info", None, "Mart"), ("Error", "it's", None)],
                                 "log_type string, log_msg string, log_location string")
    assert audit.append_log(spark, msgs, log_dir) == 2
    rows = {r["log_id"]: r for r in audit.read_log(spark, log_dir).collect()}
    assert sorted(rows) == [1, 2]
    got = sorted((r["log_type"], r["log_msg"], r["log_location"], r["is_error"]) for r in rows.values())
    assert got == [("ERROR", "it's", None, True), ("INFO", "empty", "mart", False)]
    for level in ("WARN", None):
        bad = spark.createDataFrame([(level, "x", "y")], "log_type string, log_msg string, log_location string")
        with pytest.raises(ValueError):
            audit.append_log(spark, bad, log_dir)
    assert audit.read_log(spark, log_dir).count() == 2
    audit.append_log(spark, msgs, log_dir)
    assert sorted(r["log_id"] for r in audit.read_log(spark, log_dir).collect()) == [1, 2, 3, 4]
    assert set(audit.constraint_violations(audit.read_log(spark, log_dir)).values()) == {0}


def test_report_windows(spark):
    # Made-up receipt headers for the test.
    heads = spark.createDataFrame(
        [(1, "M001", dt.date(2021, 1, 31)), (2, "M001", dt.date(2021, 12, 1)),
         (3, "M002", dt.date(2024, 2, 10)), (4, None, None)], schemas.BILLS_HEAD)
    got = {r["run_date"]: (r["start_text"], r["end_text"]) for r in mart.report_windows(heads).collect()}
    assert got == {dt.date(2021, 1, 31): ("20210101", "20210131"),
                   dt.date(2021, 12, 1): ("20210101", "20211231"),
                   dt.date(2024, 2, 10): ("20210101", "20240229")}


def test_refresh_and_backfill_resume(spark, scratch_dir):
    root = f"{scratch_dir}/wh"
    name, _ = mart.refresh(spark, SOURCE, root, "2021-02-15")
    first = _sorted_rows(mart.read_report(spark, f"{root}/reports", name))
    name, _ = mart.refresh(spark, SOURCE, root, "20210215")
    assert _sorted_rows(mart.read_report(spark, f"{root}/reports", name)) == first
    # The stored facts are the month's source rows, once.
    stored = loads.read_stored(spark, f"{root}/bills_item", "bills_item")
    src = read_table(spark, SOURCE, "bills_item").where(
        F.col("calday").between(dt.date(2021, 2, 1), dt.date(2021, 2, 28)))
    assert stored.count() == src.count()
    # A stopped backfill resumes at the first unfinished month.
    months = mart.BACKFILL_MONTHS[:3]
    broot = f"{scratch_dir}/bf"
    mart.backfill(spark, SOURCE, broot, months, stop_after=2)
    assert mart.finished_months(spark, broot) == set(months[:2])
    mart.backfill(spark, SOURCE, broot, months)
    resumed = _sorted_rows(mart.backfill_reports(spark, broot, months))
    fresh = f"{scratch_dir}/bf2"
    mart.backfill(spark, SOURCE, fresh, months)
    assert resumed == _sorted_rows(mart.backfill_reports(spark, fresh, months))


def test_source_preview_shows_unchanged_rows(spark):
    traffic = read_table(spark, SOURCE, "traffic")
    preview = loads.source_preview(traffic)
    assert preview.schema == traffic.schema and preview.count() == 10
    assert preview.exceptAll(traffic).isEmpty()
    assert loads.source_preview(traffic.limit(3)).count() == 3


def test_rows_of_several_months_are_written_as_they_come(spark, scratch_dir):
    """A load opens its files before it has seen all its rows, so it doesn't sort them first."""
    def rows(batches):
        day = pa.array([dt.date(2021, 1 + i % 6, 5) for i in range(20_000)])
        list(batches)
        yield pa.RecordBatch.from_arrays([day, pa.array([-1] * len(day), pa.int32())], ["day", "files"])
        for _ in range(100):
            files = [name for _, _, names in os.walk(f"{scratch_dir}/table") for name in names if name.endswith(".parquet")]
            if files:
                break
            time.sleep(.1)
        yield pa.RecordBatch.from_arrays([day[:1], pa.array([len(files)], pa.int32())], ["day", "files"])

    source = spark.range(0, 1, 1, 1).mapInArrow(rows, "day date, files int")
    before = spark.conf.get(storage.OPEN_FILES)
    assert storage.append_months(source, f"{scratch_dir}/table", "day") == 20_001
    stored = storage.read_current(spark, f"{scratch_dir}/table", source.schema)
    assert stored.agg(F.max("files")).first()[0] > 0 and spark.conf.get(storage.OPEN_FILES) == before
    counts = {r["month"]: r["count"] for r in stored.groupBy(F.month("day").alias("month")).count().collect()}
    assert counts == {1: 3335, 2: 3334, 3: 3333, 4: 3333, 5: 3333, 6: 3333}
