"""Delimited sources, reject limits and schema conformance."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.jobs import loads
from tillroll.operators.conform import conform
from tillroll.sources.files import read_delimited, read_delimited_with_rejects

THREE = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()),
                      T.StructField("c", T.StringType()), T.StructField("d", T.StringType())])


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_quoting_and_empty_fields(spark, scratch_dir):
    # Made-up rows: a byte-order mark, a header that differs from the schema.
    path = _write(scratch_dir, "t.csv", '﻿plant;TXT;x;y\n001;;"";"a;""b"""')
    rows = read_delimited(spark, path, THREE).collect()
    assert [tuple(r) for r in rows] == [(1, None, "", 'a;"b"')]


def test_reject_limit(spark, scratch_dir):
    good = "".join(f"{i};x;y;z\n" for i in range(5))
    nine = good + "".join("notanumber;x;y;z\n" for _ in range(9))
    rows = read_delimited_with_rejects(spark, _write(scratch_dir, "nine.csv", nine), THREE,
                                       reject_limit=10).collect()
    assert sorted(r["a"] for r in rows) == [0, 1, 2, 3, 4]
    ten = nine + "bad;x;y;z\n"
    with pytest.raises(ValueError):
        read_delimited_with_rejects(spark, _write(scratch_dir, "ten.csv", ten), THREE, reject_limit=10)


def test_conform_trims_and_checks_width(spark):
    # Made-up receipt headers for the test.
    src = spark.createDataFrame([(1, "M001   ", None)], "x long, y string, z date")
    out = conform(src, schemas.BILLS_HEAD, "bills_head").collect()
    assert out[0]["plant"] == "M001" and out[0]["billnum"] == 1
    wide = spark.createDataFrame([(1, "M0001", None)], "x long, y string, z date")
    with pytest.raises(Exception):
        conform(wide, schemas.BILLS_HEAD, "bills_head").collect()
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1,)], "x long"), schemas.BILLS_HEAD)


def test_full_reload_from_text(spark, scratch_dir):
    # Made-up store list in the delimited format of the lookup files.
    lines = "﻿plant;TXT\n" + "\n".join(f"M{i:03d};Store {i}" for i in range(1, 16))
    src = _write(scratch_dir, "shops.csv", lines)
    target = os.path.join(scratch_dir, "stores")
    for _ in range(2):
        n = loads.load_full(spark, read_delimited(spark, src, schemas.STORES), target, "stores")
        assert n == 15
    assert loads.read_stored(spark, target, "stores").count() == 15
    bad = _write(scratch_dir, "bad.csv", "plant;TXT\nM001;" + "x" * 40)
    with pytest.raises(Exception):
        loads.load_full(spark, read_delimited(spark, bad, schemas.STORES), target, "stores")
    assert loads.read_stored(spark, target, "stores").count() == 15
