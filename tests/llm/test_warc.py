"""Tests for WARC I/O and replica audits, using synthetic pages and deliberately corrupted mirrors."""

import gzip
import random
import shutil
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpus import count_rows, random_sentence
from tests.support import make_df, collect_as_dict
from visitloom.llm.fixity import MerkleTreeConfig, audit_replicas, build_merkle_trees
from visitloom.llm.warc import list_archives, read_warc, scan_records, write_warc

PAGES_SCHEMA = "url string, html string"
CAPTURED_AT = datetime(2024, 1, 1)
DEEP_TREE_CONFIG = MerkleTreeConfig(leaf_bytes=1_000, fanout=4)
WARC_FILE_NAME = "part-000000.warc.gz"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Return a directory containing a single WARC file of 100 pages."""
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (f"http://example.org/{page_id}", random_sentence(page_id, 40))
            for page_id in range(100)
        ],
    )
    write_warc(pages.coalesce(1), str(archive_dir), CAPTURED_AT)
    return archive_dir


@pytest.fixture(scope="module")
def offsets(spark, archive):
    return sorted(row.offset for row in read_warc(spark, str(archive)).collect())


def test_edge_case_pages_round_trip(spark, tmp_path):
    nested = "WARC/1.1\r\n\r\nWARC-Target-URI: inner\r\n\r\n"
    pages = [("http://a/é", "<p>東京</p>")] * 2
    pages += [
        ("http://b", nested),
        ("http://c", random_sentence(1, 400_000)),
        ("http://d", ""),
    ]
    pages_df = make_df(
        spark,
        f"{PAGES_SCHEMA}, file string",
        [*pages, (None, None), ("http://e/\r\nX: y", "z")],
    ).repartition(9)
    record_counts = collect_as_dict(
        write_warc(pages_df, str(tmp_path), CAPTURED_AT), "file", "n_records"
    )
    assert (
        record_counts.keys() == {path.name for path in tmp_path.iterdir()}
        and sum(record_counts.values()) == 7
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.iterdir()
    )

    expected = [*pages, ("about:blank", ""), ("http://e/%0D%0AX:%20y", "z")]
    records = read_warc(spark, str(tmp_path))
    assert count_rows(records, "url", "block") == count_rows(
        (url, html.encode()) for url, html in expected
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path), CAPTURED_AT)


def test_audit_locates_each_corruption_type(spark, archive, offsets, tmp_path):
    original = (archive / WARC_FILE_NAME).read_bytes()

    def flip_bit(offset):
        return (
            original[:offset] + bytes([original[offset] ^ 1]) + original[offset + 1 :]
        )

    mirrors = {
        "same": original,
        "flipped": flip_bit(offsets[40] + 99),
        # No checksum covers the gzip header timestamp, so only comparing replicas reveals the change.
        "restamped": flip_bit(offsets[0] + 5),
        "cut": original[: offsets[98] + 20],
        "deeper/gap": original[: offsets[98]] + original[offsets[99] :],
    }
    for replica in ("primary", "mirror"):
        (tmp_path / replica / "deeper").mkdir(parents=True)
        for name, content in mirrors.items():
            (tmp_path / replica / f"{name}.warc.gz").write_bytes(
                content if replica == "mirror" else original
            )
    (tmp_path / "mirror" / "extra.warc.gz").write_bytes(original[: offsets[1]])

    expected = [
        ("flipped", "mirror", 40, None, "damaged"),
        ("flipped", "primary", 40, 40, "only_here"),
        ("restamped", "mirror", 0, 0, "only_here"),
        ("restamped", "primary", 0, 0, "only_here"),
        ("cut", "mirror", 98, None, "damaged"),
        ("cut", "primary", 98, 98, "only_here"),
        ("cut", "primary", 99, 99, "only_here"),
        ("deeper/gap", "primary", 98, 98, "only_here"),
        ("deeper/gap", "primary", 99, 99, "moved"),
        ("deeper/gap", "mirror", 98, 99, "moved"),
        ("extra", "mirror", 0, 0, "only_here"),
    ]
    findings = audit_replicas(
        spark, str(tmp_path / "primary"), f"{tmp_path}/mirror/", DEEP_TREE_CONFIG
    )
    assert count_rows(
        findings, "file", "replica", "offset", "url", "finding"
    ) == count_rows(
        (
            f"{name}.warc.gz",
            replica,
            offsets[index],
            None if page_id is None else f"http://example.org/{page_id}",
            finding,
        )
        for name, replica, index, page_id, finding in expected
    )


def test_corrupt_record_changes_one_merkle_node_per_level(
    spark, archive, offsets, tmp_path
):
    mirror = shutil.copytree(archive, tmp_path / "mirror")
    with open(mirror / WARC_FILE_NAME, "r+b") as file:
        file.seek(offsets[70] + 50)
        file.write(b"rot")
    height = DEEP_TREE_CONFIG.height((archive / WARC_FILE_NAME).stat().st_size)
    primary_tree, mirror_tree = (
        build_merkle_trees(list_archives(spark, str(path)), height, DEEP_TREE_CONFIG)
        for path in (archive, mirror)
    )
    changed_nodes = set(primary_tree.collect()) - set(mirror_tree.collect())
    assert height == 4 and sorted(node.level for node in changed_nodes) == [
        0,
        1,
        2,
        3,
        4,
    ]


def make_gzip_member(block):
    return gzip.compress(
        b"WARC/1.1\r\n\r\n" + block + b"\r\n\r\n", compresslevel=0, mtime=0
    )


def random_gzip_members(rng, count):
    return [make_gzip_member(rng.randbytes(rng.randrange(3_000))) for _ in range(count)]


@pytest.mark.parametrize("seed", range(6))
def test_byte_range_scans_match_full_scan(seed):
    rng = random.Random(seed)
    nested_members = random_gzip_members(rng, 150)
    members = [
        *random_gzip_members(rng, 300),
        make_gzip_member(b"".join(nested_members)),
        make_gzip_member(rng.randbytes(200_000)),
        bytes(90_000),
    ]
    rng.shuffle(members)
    content = bytearray(b"".join(members))
    assert sum(member in content for member in nested_members) > 100
    for offset in rng.sample(range(len(content)), seed * 3):
        content[offset] ^= 1
    file = pa.BufferReader(bytes(content[: len(content) - seed]))

    all_records = list(scan_records(file, 0, file.size()))
    assert sum(record.length for record in all_records) == file.size()
    for range_bytes in (4_099, 65_536, 300_000, all_records[1].offset):
        splits = (
            scan_records(file, start, start + range_bytes)
            for start in range(0, file.size(), range_bytes)
        )
        assert [record for split in splits for record in split] == all_records


def test_large_file_is_split_across_partitions(spark, tmp_path):
    members = (
        random_gzip_members(random.Random(1), 1_000) + [make_gzip_member(b"copy")] * 500
    )
    for replica, replica_members in (
        ("primary", members),
        ("mirror", members[:999] + members[1_000:]),
    ):
        (tmp_path / replica).mkdir()
        (tmp_path / replica / WARC_FILE_NAME).write_bytes(b"".join(replica_members))
    primary = str(tmp_path / "primary")
    mirror = str(tmp_path / "mirror")

    rows_per_partition = count_rows(
        read_warc(spark, primary, range_bytes=100_000), spark_partition_id()
    )
    assert (
        sum(rows_per_partition.values()) == len(members)
        and len(rows_per_partition) > 10
    )

    split_findings = audit_replicas(
        spark, primary, mirror, MerkleTreeConfig(range_bytes=100_000)
    ).collect()
    assert count_rows(split_findings) == count_rows(
        audit_replicas(spark, primary, mirror).collect()
    )
    missing_records = [
        (row.replica, row.offset) for row in split_findings if row.finding != "moved"
    ]
    assert missing_records == [("primary", sum(map(len, members[:999])))]


def test_large_file_among_small_files_is_split_across_partitions(spark, tmp_path):
    (tmp_path / WARC_FILE_NAME).write_bytes(
        b"".join(random_gzip_members(random.Random(2), 1_000))
    )
    for index in range(300):
        (tmp_path / f"small-{index}.warc.gz").write_bytes(make_gzip_member(b"small"))
    records = read_warc(spark, str(tmp_path), range_bytes=100_000).where(
        col("file") == WARC_FILE_NAME
    )
    rows_per_partition = count_rows(records, spark_partition_id())
    assert sum(rows_per_partition.values()) == 1_000 and len(rows_per_partition) > 4


def test_merkle_config_rejects_fanout_of_one():
    with pytest.raises(ValueError):
        MerkleTreeConfig(fanout=1)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_warc(
            make_df(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURED_AT
        ).collect()
        == []
    )
    assert audit_replicas(spark, str(tmp_path), str(tmp_path)).collect() == []
