"""Loading CSV extracts: every readable value survives, every other record is set aside with its text."""

import csv
import os
import tempfile

import pytest

from orderlens import schemas
from orderlens.sources import load, releases
from orderlens.sources.raw import read_table


def _write(folder, name, rows, extra=""):
    with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow([f.name for f in schemas.RAW_SCHEMAS[name].fields])
        writer.writerows(rows)
        out.write(extra)


@pytest.fixture()
def extracts():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in load.LOADED_TABLES:
        _write(folder, name, [])
    return folder


def _release(spark, folder):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in load.load_raw_extracts(spark, folder, out).collect()}
    return report, releases.current_release(spark, out)


def test_values_survive_as_they_are_written(spark, extracts):
    cities = ["são\npaulo", 'a "b", c', " x ", "back\\slash\\", "a\r\nb", "são", "", "\t", "'"]
    _write(extracts, "buyers", [(f"c{i}", "p", "00123", city, "SP") for i, city in enumerate(cities)])
    report, folder = _release(spark, extracts)
    rows = read_table(spark, folder, "buyers").orderBy("customer_id").collect()
    assert [r["customer_city"] for r in rows] == [c or None for c in cities]
    assert {r["customer_zip_code_prefix"] for r in rows} == {"00123"}
    assert report["buyers", "customer_city"] == (9, 8, 8, 0) and report["buyers", "customer_unique_id"] == (9, 9, 1, 0)
    assert report["sellers", "seller_id"] == (0, 0, 0, 0) and len(report) == sum(len(schemas.RAW_SCHEMAS[t].fields) for t in load.LOADED_TABLES)
    assert not os.path.exists(os.path.join(folder, "set_aside"))


def test_unreadable_records_keep_their_text(spark, extracts):
    when = "2017-01-02 03:04:05.000006"
    good = ("r1", "o1", 5, None, "fine", when, when)
    # Deliberately broken for the test: a score in words, a wrong date, a missing field and one too many.
    bad = [("r2", "o2", "five", None, 'two\nlines, "quoted"', when, when), ("r3", "o3", "x", None, None, "31/12/2017", when)]
    _write(extracts, "order_reviews", [good, *bad], f"r4,o4,3,,,{when}\nr5,o5,3,,,{when},{when},more\n")
    report, folder = _release(spark, extracts)
    (kept,) = read_table(spark, folder, "order_reviews").collect()
    assert kept["review_id"] == "r1" and kept["review_score"] == 5 and kept["review_creation_date"].microsecond == 6
    aside = {r["record"]: r["columns"] for r in spark.read.parquet(os.path.join(folder, "set_aside", "order_reviews.parquet")).collect()}
    assert aside == {
        f'r2,o2,five,,"two\nlines, ""quoted""",{when},{when}': ["review_score"],
        f"r3,o3,x,,,31/12/2017,{when}": ["review_score", "review_creation_date"],
        f"r4,o4,3,,,{when}": [],
        f"r5,o5,3,,,{when},{when},more": [],
    }
    assert report["order_reviews", "review_score"] == (1, 1, 1, 2) and report["order_reviews", "review_creation_date"] == (1, 1, 1, 1)


def test_a_missing_orders_file_stops_the_load(spark, extracts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "buyers", [])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load.load_raw_extracts(spark, folder, out)
    assert os.listdir(out) == []


def test_a_release_that_is_not_published_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(FileNotFoundError):
        releases.current_release(spark, root)
    for _ in range(11):
        latest = releases.new_release(root)
        releases.publish(spark, latest)
    releases.new_release(root)
    assert releases.current_release(spark, root) == latest
