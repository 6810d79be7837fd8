"""Headed CSV files: types follow from the values of all files. All rows are made up for the tests."""

import csv
import os
import tempfile

from svmframe.sources.csv_files import read_csv_inferred

HEADER = ["a name", "n.2", "day", "x", "text", "sparse", "empty", "mixed"]
ROWS = [
    ["a b", "1", "2027-01-01", "3.5", ' x "q", \r\n y  ', "12", "", "1"],
    ["", "2", "", "1e3", "trail  ", "", "", "2.5"],
    ["7", "-3", "2020-02-02", ".5", "two\nlines", "5", "", "x"],
]


def folder(*files):
    path = tempfile.mkdtemp(prefix="svmframe-csv-")
    for i, rows in enumerate(files):
        with open(os.path.join(path, f"{i}.csv"), "w", newline="", encoding="utf-8") as fh:
            csv.writer(fh, lineterminator="\n").writerows([HEADER, *rows])
    return path


def test_types_and_values(spark):
    df = read_csv_inferred(spark, folder(ROWS[:2], ROWS[2:]))
    assert dict(df.dtypes) == {"a name": "string", "n.2": "bigint", "day": "string", "x": "double", "text": "string", "sparse": "bigint", "empty": "string", "mixed": "string"}
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: r[1])
    assert got == [
        ("7", -3, "2020-02-02", 0.5, "two\nlines", 5, None, "x"),
        ("a b", 1, "2027-01-01", 3.5, ' x "q", \r\n y  ', 12, None, "1"),
        (None, 2, None, 1000.0, "trail  ", None, None, "2.5"),
    ]


def test_number_of_files_does_not_matter(spark):
    one, many = read_csv_inferred(spark, folder(ROWS)), read_csv_inferred(spark, folder(*([r] for r in ROWS)))
    assert one.dtypes == many.dtypes
    assert one.exceptAll(many).count() == 0 == many.exceptAll(one).count()


def test_whole_numbers_and_numbers(spark):
    # A whole number that BIGINT can't hold makes its column DOUBLE; one text value makes it STRING.
    rows = [["a", "99999999999999999999", "1", "1", "1", "1", "", "1"], ["b", "1", "2", "+2.", "2", "0x1", "", "NaN"]]
    assert [t for _, t in read_csv_inferred(spark, folder(rows)).dtypes] == ["string", "double", "bigint", "double", "bigint", "string", "string", "string"]


def test_header_only(spark):
    df = read_csv_inferred(spark, folder([]))
    assert df.columns == HEADER and df.count() == 0
