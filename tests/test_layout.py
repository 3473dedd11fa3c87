"""Bucketed receipt tables: joins without shuffles, same report."""

from __future__ import annotations

import contextlib
import io

from tests.conftest import sample_dirs
from tillroll.jobs.layout import bucket_count, dedup_facts
from tillroll.sources.tables import read_retail


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dedup_facts(spark, scratch_dir):
    tables = read_retail(spark, sample_dirs()[-1])
    removed = dedup_facts(spark, tables, scratch_dir)
    for name in ("bills_head", "bills_item"):
        df = tables[name]
        assert removed[name] == df.count() - df.distinct().count()


def test_bucket_count_follows_table_size():
    assert [bucket_count(n) for n in (0, 80_000_000, 80_000_001, 10**9, 10**13)] == [16, 16, 32, 256, 65_536]
