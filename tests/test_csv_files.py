"""CSV files with broken rows, made up for the test."""

from __future__ import annotations

import datetime

import pytest

from brokerlane.sources import csv_files

SCHEMA = "id string, size int, share double, note string, active boolean, seen timestamp_ntz"
HEADER = "id,size,share,note,active,seen\n"
GOOD = '''a,40.0,0.1,plain,True,2024-01-02 03:04:05.123456
a,40.0,0.1,plain,True,2024-01-02 03:04:05.123456
b,,,"with, comma",False,2024-01-02
c,-3,NaN,"two
lines and ""quotes""",,
d,1,2,"",,
'''
BAD = {
    "e,1,0.5,too few,True": "not 6 fields",
    "f,1,0.5,too many,True,2024-01-02,x": "not 6 fields",
    "g,n/a,0.5,,True,2024-01-02": "size is not int: n/a",
    'h,1,0.5,"has, comma",maybe,2024-01-02': "active is not boolean: maybe",
    "i,1,0.5,,True,some day": "seen is not timestamp_ntz: some day",
}


def test_load_csv(spark, tmp_path):
    (tmp_path / "t.csv").write_text(HEADER + GOOD + "\n".join(BAD) + "\nj,2.5,0.5,half,True,\nk,3000000000,0.5,large,True,\nz,7,,last,,\n")
    schema = spark.createDataFrame([], SCHEMA).schema
    rows, malformed = csv_files.load_csv(spark, str(tmp_path / "t.csv"), schema)
    assert rows.schema == schema
    first = ("a", 40, 0.1, "plain", True, datetime.datetime(2024, 1, 2, 3, 4, 5, 123456))
    assert [tuple(r) for r in rows.orderBy("id").collect()] == [
        first, first, ("b", None, None, "with, comma", False, datetime.datetime(2024, 1, 2)),
        ("c", -3, None, 'two\nlines and "quotes"', None, None), ("d", 1, 2.0, None, None, None), ("z", 7, None, "last", None, None),
    ]
    found = malformed.collect()
    assert {r.text: r.reason for r in found if r.text[0] not in "jk"} == BAD and len(found) == len(BAD) + 2
    assert {r.text[0]: r.reason.split(":")[0] for r in found if r.text[0] in "jk"} == dict.fromkeys("jk", "size is not int")
    assert all(r.file.endswith("t.csv") for r in found)


def test_other_header(spark, tmp_path):
    (tmp_path / "t.csv").write_text("size,id,share,note,active,seen\n1,a,,,,\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_files.load_csv(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], SCHEMA).schema)
