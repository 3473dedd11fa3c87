"""Files with malformed rows, the history of promotions, and the checked publication."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tillroll import schemas
from tillroll.jobs import loads, promo_history, publication, rejects
from tillroll.sources.tables import read_retail


def test_good_rows_load_and_bad_ones_are_kept_with_their_cause(spark, scratch_dir):
    """Made-up promotion types; quotes, delimiters and line breaks inside text are no fault."""
    def load(name: str, text: str, limit: int = 10):
        path = os.path.join(scratch_dir, name)
        with open(path, "w", encoding="utf-8") as file:
            file.write("CODE;TXT\n" + text)
        return rejects.load_with_rejects(spark, path, scratch_dir, "promo_types", limit)

    good = '1;"a ""b""; c"\n2;"two\nlines"\n;\n3;' + "x" * 50 + "    \n3;\"\"\n"
    bad = {"4": "wrong number of fields", "5;x;y": "wrong number of fields", "6.5;x": "promo_type is not of type int",
           f"7;{'y' * 51}": "promo_txt is wider than 50"}
    first = load("first.csv", good + "\n".join(bad))
    assert first == rejects.FileLoad("promo_types", 9, 4, True, 5)
    stored = {tuple(r) for r in loads.read_stored(spark, f"{scratch_dir}/promo_types", "promo_types").collect()}
    assert stored == {(1, 'a "b"; c'), (2, "two\nlines"), (None, None), (3, "x" * 50), (3, "")}
    kept = rejects.read_rejected(spark, scratch_dir).collect()
    assert {r["raw_text"].strip(): r["fault"] for r in kept} == bad
    assert all(r["file"].endswith("first.csv") and r["table_name"] == "promo_types" for r in kept)
    # At the limit the file is refused, its bad rows are kept, and the lookup stays.
    assert load("second.csv", "8;fine\n" + "\n".join(bad), 4) == rejects.FileLoad("promo_types", 5, 4, False, 5)
    assert rejects.read_rejected(spark, scratch_dir).count() == 8
    assert load("third.csv", "8;fine\n" + "\n".join(bad), 5) == rejects.FileLoad("promo_types", 5, 4, True, 1)
    assert load("empty.csv", "") == rejects.FileLoad("promo_types", 0, 0, True, 0)


def test_history_of_promotions(spark, scratch_dir):
    """P1 pauses in February; P2 changes its discount; a row of NULLs is a promotion too."""
    def take(month: int, *rows):
        promos = spark.createDataFrame([(i, None, 1, None, d) for i, d in rows], schemas.PROMOS)
        promo_history.take_delivery(spark, promos, scratch_dir, dt.date(2021, month, 1))
        return {(r["coupon_promo"], r["discount"], r["valid_from"].month, r["valid_to"] and (r["valid_to"].month, r["valid_to"].day))
                for r in promo_history.read_history(spark, scratch_dir).collect()}

    take(1, ("P1", 5), ("P1 ", 5), ("P2", 10), (None, None))
    take(2, ("P2", 10), (None, None))
    end = take(3, ("P1", 5), ("P2", 15), (None, None))
    assert end == {("P1", 5, 1, (1, 31)), ("P1", 5, 3, None), ("P2", 10, 1, (2, 28)), ("P2", 15, 3, None), (None, None, 1, None)}
    assert take(3, ("P1", 5), ("P2", 15), (None, None)) == end
    with pytest.raises(ValueError):
        take(2, ("P1", 5))
    coupons = [(None, day, num, promo, None, None) for day, num, promo in (
        ("20210131", "a", "P1 "), ("2021-01-31", "a ", "P1"), ("01.02.2021", "b", "P1"), ("20210228", "c", "P2"), ("20210301", "c", "P2"),
        ("20210302", "d", "P2"), ("soon", "e", "P2"), ("20210302", None, "P2"), ("20210302", "f", "p2"), ("20210302", "g", None))]
    counted = promo_history.coupons_by_version(promo_history.read_history(spark, scratch_dir), spark.createDataFrame(coupons, schemas.COUPONS))
    assert {(r["coupon_promo"], r["valid_from"].month): r["coupons"] for r in counted.collect()} == {
        ("P1", 1): 1, ("P1", 3): 0, ("P2", 1): 1, ("P2", 3): 2, (None, 1): 0}
    # The latest delivery comes again, corrected: P2 never changed, and P1 did not return.
    assert take(3, ("P2", 10), (None, None)) == {("P1", 5, 1, (1, 31)), ("P2", 10, 1, None), (None, None, 1, None)}
