"""Test CSV reading and writing. All file contents, including the malformed ones, are synthetic."""

import datetime as dt
import re

import pytest

from stayline.sources import csv_lines
from stayline.sources.csv_files import (
    SourceError,
    export_csv,
    naming_unreadable_files,
    read_csv,
)
from tests.awkward import HEADER
from tests.support import INF, NAN, assert_same_rows, create_df

SCHEMA = {"text": "string", "whole": "bigint", "fraction": "double"}


@pytest.mark.parametrize(
    ("multiline", "breaks"), [(False, []), (True, ["a\nb", "a\r\nb", "a\r"])]
)
def test_round_trip_preserves_values(spark, tmp_path, multiline, breaks):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "#a",
        "null",
        "NaN",
        "\N{NBSP}é",
        *breaks,
    ]
    numbers = [
        (None, None),
        (-(2**63), NAN),
        (2**63 - 1, INF),
        (0, -INF),
        (1, 0.1 + 0.2),
    ]
    rows = [(text, *pair) for text in texts for pair in numbers]
    assert_same_rows(
        export_csv(create_df(spark, rows, SCHEMA), str(tmp_path), "rows"), rows
    )
    [path] = tmp_path.iterdir()
    assert re.fullmatch(r"rows_\d{10}", path.name)
    assert_same_rows(read_csv(spark, str(path), SCHEMA, multiline=multiline), rows)


def test_export_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(NotADirectoryError):
        export_csv(spark.range(1), str(tmp_path / "absent"), "rows")


def test_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("whole,other,text\n1,x,a\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path), SCHEMA, required=["text"]), [("a", 1, None)]
    )


def test_parses_python_style_number_and_date_formats(spark, tmp_path):
    lines = [
        "whole,fraction,date",
        "3.0,nan,2017-03-02",
        ",inf,2017-03-02 00:00:00",
        '"",-inf,20170302.0',
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    df = read_csv(
        spark,
        str(tmp_path),
        {"whole": "bigint", "fraction": "double", "date": "bigint"},
    )
    assert_same_rows(
        df, [(3, NAN, 20170302), (None, INF, 20170302), (None, -INF, 20170302)]
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "missing"),
        ("", "empty"),
        ("text,whole\na,1\n", "lacks the columns fraction"),
        ("text,whole,fraction\na,one,1\n", r"unreadable: .*a\.csv"),
        ("text,whole,fraction\na,1.5,1\n", "no whole number in whole: 1.5$"),
        ("text,whole,fraction\na,1,one\n", r"unreadable: .*a\.csv"),
        ("text,whole,fraction\na,1,1,1\n", r"unreadable: .*a\.csv"),
    ],
)
def test_invalid_sources_raise_descriptive_errors(spark, tmp_path, content, complaint):
    if content is not None:
        (tmp_path / "a.csv").write_text(content)
    with pytest.raises(SourceError, match=complaint), naming_unreadable_files():
        read_csv(spark, str(tmp_path / "a.csv"), SCHEMA).collect()


def test_loads_valid_files_and_reports_invalid_files(spark, store, tmp_path):
    contents = {
        "good": f"\N{BOM}{HEADER}\r\na,20170301,1,two\r\n",
        "other": "a;b\n1;2\n",
        "zero": "",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    paths = [str(tmp_path / f"{name}.csv") for name in (*contents, "absent")]
    loaded_df = csv_lines.load_files(spark, paths, store)
    assert_same_rows(
        loaded_df.drop("file_name"), [("a", dt.date(2017, 3, 1), 1, *[None] * 6)]
    )
    assert_same_rows(
        store.read(csv_lines.REPORT_TABLE).select("status"),
        [("loaded",), ("wrong_header",)],
    )
    assert sorted(store.read_document("unread_files").values()) == ["empty", "missing"]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 1001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_df = csv_lines.read_lines(session, [str(tmp_path / "a.csv")])
    assert_same_rows(
        lines_df.select("line_no", "line"),
        [(line_no, str(line_no)) for line_no in range(1, 1001)],
    )
