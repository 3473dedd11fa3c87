"""The first load from files, the audit log's constraints, and comparing builds of a report."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import plain_report
from tests.conftest import assert_same_rows, sample_dirs
from tillroll import schemas
from tillroll.jobs import audit, loads, mart, warehouse
from tillroll.sources.files import read_delimited, write_delimited
from tillroll.sources.tables import read_retail


@pytest.mark.parametrize("source", sample_dirs())
def test_first_load(spark, source):
    """The published report equals one computed row by row over the period's facts alone."""
    plain = plain_report.load(source)
    period = (dt.date(2021, 1, 1), dt.date(2021, 2, 28))
    for table, column in schemas.FACT_DATE_COLUMNS.items():
        plain[table] = plain_report.between(plain[table], column, *period)
    assert_same_rows(warehouse.run_warehouse_first_load(spark, source), plain_report.report(plain))


def test_text_survives_delimited_files(spark, scratch_dir):
    """Made-up names with everything that a delimited file could confuse."""
    rows = [("M001", 'a "quoted"; name'), ("M002", ""), ("M003", None), (None, "two\nlines"), ("M004  ", " blanks "), ('"', ";")]
    stores = spark.createDataFrame(rows, schemas.STORES)
    write_delimited(stores, f"{scratch_dir}/stores")
    back = read_delimited(spark, f"{scratch_dir}/stores", schemas.STORES, multiline=True)
    assert sorted(map(str, back.collect())) == sorted(map(str, stores.collect()))


def test_malformed_file_keeps_old_rows(spark, scratch_dir):
    def load(text: str) -> int:
        path = os.path.join(scratch_dir, f"{abs(hash(text))}.csv")
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
        return warehouse.load_lookup_file(spark, path, scratch_dir, "promo_types")

    assert load("CODE;TXT\n1;fixed\n2;percent\n") == 2  # other column names: columns bind by position
    for bad in ("a;b\n1;x\ntwo;y\n", "a;b\n1;x\n2;y;z\n", "a;b\n1\n", f"a;b\n1;{'x' * 51}\n"):
        with pytest.raises(Exception):
            load(bad)
        stored = loads.read_stored(spark, f"{scratch_dir}/promo_types", "promo_types")
        assert sorted(r[0] for r in stored.collect()) == [1, 2]


def test_log_refuses_batches_that_break_its_constraints(spark, scratch_dir):
    log_dir = f"{scratch_dir}/logs"
    audit.log_messages(spark, log_dir, [("INFO", "first", None), ("INFO", "second", None)])
    now = dt.datetime(2021, 3, 1)
    good = [(3, now, "INFO", "third", None, False, None), (4, now, "ERROR", "fourth", "x", True, "y")]
    bad = [[good[0], good[0]], [(2, *good[0][1:])], [(None, *good[0][1:])]]
    bad += [[good[0], (*good[1][:i], None, *good[1][i + 1:])] for i in (1, 2, 3)]
    nullable = "log_id long, log_timestamp timestamp, log_type string, log_msg string, log_location string, is_error boolean, log_user string"
    for batch in bad:
        with pytest.raises(ValueError, match="refused"):
            audit.write_log(spark, spark.createDataFrame(batch, nullable), log_dir)
        assert audit.read_log(spark, log_dir).count() == 2
    assert audit.write_log(spark, spark.createDataFrame(good, nullable), log_dir) == 2
    assert sorted(r["log_id"] for r in audit.read_log(spark, log_dir).collect()) == [1, 2, 3, 4]


def test_compare_builds(spark):
    def build(*rows):
        return spark.createDataFrame([(*r[:2], *(None if v is None else v for v in r[2:]), *([None] * 5)) for r in rows],
                                     schemas.REPORT.simpleString().replace("struct<", "")[:-1].replace(":", " "))

    from decimal import Decimal as D
    before = build(("A", None, D(10), None, None, 1, 1, 0, 0), ("B", "b", D(5), D(1), D(4), 2, 1, 0, 0), ("C", "c", None, None, None, 1, 1, 7, 0))
    after = build(("A", None, D(10), D(0), None, 1, 1, 0, 0), ("C", "c", None, None, None, 1, 1, 7, 0), ("D", "d", D(2), None, None, 1, 1, 0, 0))
    got = {r["plant"]: r for r in warehouse.compare_builds(before, after).collect()}
    assert {p: r["status"] for p, r in got.items()} == {"A": "changed", "B": "removed", "C": "unchanged", "D": "added"}
    assert (got["B"]["revenue_change"], got["B"]["goods_sold_change"], got["D"]["revenue_change"]) == (-5, -2, 2)
    assert got["A"]["discount_change"] == 0 and got["D"]["revenue_before"] is None
    same = warehouse.compare_builds(before, before)
    assert {r["status"] for r in same.collect()} == {"unchanged"}


def test_double_loaded_day_shows_as_changed(spark):
    source = sample_dirs()[0]
    got = warehouse.run_report_reconciliation(spark, source).toPandas()
    plain = plain_report.load(source)
    first = dt.date(2021, 2, 1)
    doubled = dict(plain)
    for table, column in schemas.FACT_DATE_COLUMNS.items():
        own = plain_report.between(plain[table], column, dt.date(2021, 1, 1), dt.date(2021, 3, 1))
        plain[table] = own
        doubled[table] = plain_report.pd.concat([own, plain_report.between(own, column, first, first)])
    for side, tables in (("before", doubled), ("after", plain)):
        expected = plain_report.report(tables).set_index("plant").revenue.astype(float)
        assert got.set_index("plant")[f"revenue_{side}"].astype(float).to_dict() == pytest.approx(expected.to_dict())
    assert set(got.status) <= {"changed", "unchanged"} and (got.status == "changed").any()


def test_earlier_build_survives_a_rebuild(spark, scratch_dir):
    tables = read_retail(spark, sample_dirs()[0])
    name, rows = mart.build_report(spark, tables, "20210101", "20210131", scratch_dir, f"{scratch_dir}/logs")
    kept = warehouse.archive_build(spark, scratch_dir, name, "1")
    mart.build_report(spark, tables | {"bills_item": tables["bills_item"].where(F.lit(False))}, "20210101", "20210131",
                      scratch_dir, f"{scratch_dir}/logs")
    assert kept.count() == rows > 0 and mart.read_report(spark, scratch_dir, name).count() == 0
