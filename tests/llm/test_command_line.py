"""Test the CLI jobs whose input is not a corpus table directory. All files and records are synthetic."""

import gzip

from tests.llm.corpus import count_rows
from tests.support import make_df, collect_as_dict
from visitloom.llm.__main__ import main


def test_file_licenses_job_writes_detected_and_inherited_licenses(
    spark, tmp_path, capsys
):
    files_df = make_df(
        spark,
        "repo string, path string, text string",
        [("r", "LICENSE", "MIT License"), ("r", "a/b.c", "")],
    )
    files_df.write.parquet(f"{tmp_path}/files")
    main(["file_licenses", "--files", f"{tmp_path}/files", "--output", str(tmp_path)])
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_as_dict(output_df, "path", "license", "is_inherited") == {
        "LICENSE": ("MIT", False),
        "a/b.c": ("MIT", True),
    }


def test_replica_differences_job_reports_record_missing_from_empty_mirror_file(
    spark, tmp_path, capsys
):
    for replica, content in (
        ("a", gzip.compress(b"WARC/1.1\r\n\r\npage\r\n\r\n")),
        ("b", b""),
    ):
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "crawl.warc.gz").write_bytes(content)
    main(
        [
            "replica_differences",
            "--primary",
            f"{tmp_path}/a",
            "--mirror",
            f"{tmp_path}/b",
            "--output",
            str(tmp_path),
        ]
    )
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert count_rows(output_df, "file", "replica", "finding") == count_rows(
        [("crawl.warc.gz", "primary", "only_here")]
    )
