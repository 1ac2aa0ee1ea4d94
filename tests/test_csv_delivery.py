"""Tests for reading CSV files from disk. All files, including the malformed ones, are synthetic."""

import csv
import gzip
from pathlib import Path

import pytest

from tests.support import assert_same_rows, make_df, collect_as_dict
from visitloom.schemas import CSV_LINES
from visitloom.sources.csv_delivery import USER_FEED, read_csv_files, read_csv_lines
from visitloom.sources.exports import get_latest_complete_run_path


def read_user_rows(spark, input_dir):
    return (
        read_csv_files(spark, str(input_dir), USER_FEED)
        .all_rows()
        .drop("file_name")
        .collect()
    )


def read_missing_columns_report(spark, output_dir):
    part_files = Path(
        get_latest_complete_run_path(spark, f"{output_dir}/rejected_files/users")
    ).glob("*.csv")
    rows = (
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    )
    return {row["file_name"].rpartition("/")[2]: row["missing_columns"] for row in rows}


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_handles_bom_crlf_quoted_headers_and_gzip(spark, tmp_path, gap):
    excel_csv = (
        f'\N{BYTE ORDER MARK}UserID,Signup Date\r\n U1 ,2018-05-01\r\n"U{gap}2",\r\n'
    )
    quoted_csv = f'"Segment","UserID","Signup Date"\n"a ""b"",{gap}c",null,""\n'
    (tmp_path / "from excel.csv").write_bytes(excel_csv.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(quoted_csv.encode()))
    expected = [
        (" U1 ", "2018-05-01", None),
        (f"U{gap}2", None, None),
        ("null", None, f'a "b",{gap}c'),
    ]
    assert_same_rows(read_user_rows(spark, tmp_path), expected)


def test_quoted_newline_and_unclosed_quote_preserve_row_boundaries(spark, tmp_path):
    (tmp_path / "users.csv").write_text(
        'UserID,Signup Date,Segment\nU1,,"two\nlines"\n'
    )
    (tmp_path / "stray.csv").write_text(
        'UserID,Signup Date,Segment\nU2,,"open\nU3,,A\n'
    )
    assert_same_rows(
        read_user_rows(spark, tmp_path),
        [("U1", None, "two\nlines"), ("U2", None, "open"), ("U3", None, "A")],
    )


def test_reads_very_wide_and_narrow_files_together(spark, tmp_path):
    extra_columns = [f"extra{i}" for i in range(1_001)]
    header = "UserID,Signup Date"
    lines_by_file = {
        "wide": [",".join([*extra_columns, header]), "x," * 1_001 + "U1,"],
        "plain": [header, "U2,"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    users_df = read_csv_files(spark, str(tmp_path), USER_FEED).all_rows()
    assert collect_as_dict(users_df, "user_id", "extra1000") == {"U1": "x", "U2": None}
    lines_df = make_df(
        spark,
        CSV_LINES,
        [
            (name, *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines, 1)
        ],
    )
    assert collect_as_dict(
        read_csv_lines(lines_df, USER_FEED).all_rows(), "user_id", "file_name"
    ) == {"U1": "wide", "U2": "plain"}


def test_files_split_across_partitions_use_their_own_column_order(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "1024"})
    (tmp_path / "a.csv").write_text(
        "UserID,Signup Date\n" + "".join(f"a{i},day\n" for i in range(500))
    )
    (tmp_path / "b.csv").write_text(
        "Signup Date,UserID\n" + "".join(f"day,b{i}\n" for i in range(500))
    )
    expected = [(f"{prefix}{i}", "day", None) for prefix in "ab" for i in range(500)]
    assert_same_rows(read_user_rows(spark, tmp_path), expected)


def test_rejected_files_are_excluded_and_reported(spark, tmp_path):
    (tmp_path / "good.csv").write_text("UserID,Signup Date\nU1,\n")
    (tmp_path / "bad.csv").write_text("userid,Segment\nU2,A\n")
    (tmp_path / "empty.csv").touch()
    accepted_df = read_csv_files(spark, f"{tmp_path}/*.csv", USER_FEED).accepted_rows(
        f"{tmp_path}/out"
    )
    assert [row.user_id for row in accepted_df.collect()] == ["U1"]
    assert read_missing_columns_report(spark, tmp_path / "out") == dict.fromkeys(
        ["bad.csv", "empty.csv"], "Signup Date,UserID"
    )

    read_csv_files(spark, f"{tmp_path}/good.csv", USER_FEED).accepted_rows(
        f"{tmp_path}/out"
    )
    assert read_missing_columns_report(spark, tmp_path / "out") == {}
