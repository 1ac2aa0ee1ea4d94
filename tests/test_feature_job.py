"""Tests for the feature job's CLI and snapshot lifecycle, using small synthetic CSV files."""

import csv
from pathlib import Path

import pytest

from tests.support import assert_same_rows, make_hit, collect_as_dict, make_logs_df
from visitloom import LogSource, Period, RunConfig, Snapshot, read_features, run_on_csv
from visitloom.__main__ import main
from visitloom.schemas import FEATURE_HEADERS
from visitloom.sources.csv_delivery import VISIT_FEED, read_csv_files

USERS_CSV = "UserID,Signup Date\nU99,2018-05-01 10:00:00+00:00\nU100,\nU99,2018-05-03\n"
HEADER = "webClientID,VisitDateTime,ProductID,UserID,Activity,OS"
ALTERNATE_HEADER = (
    "OS,Referrer.Kind,Activity,UserID,ProductID,VisitDateTime,webClientID"
)
VISIT_CSV_FILES = {
    "a.csv": f'{HEADER}\nW1,2018-05-22 10:00:00.000,"Lamp, Red",U99,PAGELOAD,Windows\n\nW1,,"lamp, red",U99,,\n',
    "b.csv": f"{ALTERNATE_HEADER}\nwindows,ad,click,U99,,1527120000000000000,W1\n",
    "c.csv": f"{HEADER}\n",
}


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "users.csv").write_text(USERS_CSV)
    (tmp_path / "visits").mkdir()
    for name, text in VISIT_CSV_FILES.items():
        (tmp_path / "visits" / name).write_text(text)
    return {
        "users": f"{tmp_path}/users.csv",
        "visits": f"{tmp_path}/visits",
        "output": f"{tmp_path}/out",
    }


def build_cli_args(inputs, *extra_args):
    return [
        "features",
        *(arg for name, path in inputs.items() for arg in (f"--{name}", path)),
        *extra_args,
    ]


def list_snapshot_versions(inputs):
    """Return the committed version files of all snapshots in the output directory."""
    return sorted(Path(inputs["output"]).glob("snapshots/*/versions/*.json"))


def test_cli_writes_sorted_csv_with_header(spark, settings, inputs, capsys):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    main(build_cli_args(inputs))
    part_files = sorted(Path(capsys.readouterr().out.strip()).glob("*.csv"))
    rows_per_file = [
        list(csv.reader(part_file.read_text().splitlines())) for part_file in part_files
    ]
    assert all(rows[0] == list(FEATURE_HEADERS.values()) for rows in rows_per_file)
    assert [row for rows in rows_per_file for row in rows[1:]] == [
        ["U100", "0", "0", "", "Product101", "", "Product101", "0", "0"],
        ["U99", "2", "1", "27", "lamp, red", "windows", "lamp, red", "2", "1"],
    ]


@pytest.mark.parametrize(
    "dates", [("--start", "7 May"), ("--end", "2018-05-20"), ("--as-of", "20180528")]
)
def test_cli_rejects_invalid_dates(inputs, dates):
    with pytest.raises(SystemExit) as exc_info:
        main(build_cli_args(inputs, *dates))
    assert exc_info.value.code == 2 and not Path(inputs["output"]).exists()


def test_cli_fails_on_missing_column(spark, inputs, capsys):
    Path(inputs["visits"], "d.csv").write_text(
        f"{HEADER.replace('UserID', 'User')}\nW1,,,,,\n"
    )
    with pytest.raises(SystemExit) as exc_info:
        main(build_cli_args(inputs))
    assert exc_info.value.code == 1 and "d.csv lacks UserID" in capsys.readouterr().err
    assert not list_snapshot_versions(inputs)


def test_cli_fails_on_input_without_header(spark, inputs, capsys):
    Path(inputs["users"]).write_text("")
    with pytest.raises(SystemExit) as exc_info:
        main(build_cli_args(inputs))
    assert exc_info.value.code == 1 and "has a header" in capsys.readouterr().err


def test_extra_columns_pass_through(spark, inputs):
    visits_df = read_csv_files(spark, inputs["visits"], VISIT_FEED).all_rows()
    assert collect_as_dict(visits_df, "activity", "`Referrer.Kind`", "os") == {
        "PAGELOAD": (None, "Windows"),
        None: (None, None),
        "click": ("ad", "windows"),
    }


def test_snapshot_is_reused_until_period_or_visit_files_change(spark, inputs):
    def compute_click_counts(config=RunConfig()):
        return collect_as_dict(
            run_on_csv(spark, *inputs.values(), config), "user_id", "clicks_7d"
        )

    assert compute_click_counts() == {"U100": 0, "U99": 1}
    initial_versions = list_snapshot_versions(inputs)
    Path(inputs["users"]).write_text(f"{USERS_CSV}U7,\n")
    assert (
        compute_click_counts() == {"U100": 0, "U7": 0, "U99": 1}
        and list_snapshot_versions(inputs) == initial_versions
    )

    assert (
        compute_click_counts(RunConfig(Period.parse("2018-05-14", "2018-06-04")))["U99"]
        == 0
    )
    Path(inputs["visits"], "late.csv").write_text(
        f"{HEADER}\nW1,2018-05-27,p,U99,click,ios\n"
    )
    assert (
        compute_click_counts()["U99"] == 2 and len(list_snapshot_versions(inputs)) == 3
    )
    assert (
        collect_as_dict(read_features(spark, inputs["output"]), "user_id", "clicks_7d")[
            "U99"
        ]
        == 2
    )


def test_uncommitted_snapshot_is_rebuilt_and_committed_snapshot_skips_log_read(
    spark, tmp_path
):
    logs_df = make_logs_df(
        spark, [make_hit(day, f"2018-05-{day}") for day in range(10, 20)]
    )
    source = LogSource("log", lambda: logs_df)
    interrupted_snapshot = Snapshot(spark, str(tmp_path))
    interrupted_snapshot.table.stage(
        interrupted_snapshot.repair(source).where("log_id < 14")
    )

    restarted_snapshot = Snapshot(spark, str(tmp_path))
    assert not restarted_snapshot.table.exists
    rows = restarted_snapshot.visits(source).collect()
    assert sorted(row.log_id for row in rows) == list(range(10, 20))

    failing_source = LogSource("log", lambda: pytest.fail("the log was opened again"))
    assert_same_rows(
        Snapshot(spark, str(tmp_path)).visits(failing_source).collect(), rows
    )
