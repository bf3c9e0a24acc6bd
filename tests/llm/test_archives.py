"""Tests for WARC round trips and replica audits with simulated corruption."""

import gzip
import shutil
from datetime import datetime

import pytest

from loomstat.errors import InputError
from loomstat.llm.fixity import MerkleForest, audit_replicas, find_unindexed_ranges
from loomstat.llm.warc import INDEX_SCHEMA, index_warc, read_warc, write_warc
from tests.llm.corpora import (
    conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 1, 2, 3, 4, 5)
PAGES = [(n, f"https://example.org/{n}", random_text(n, n % 30)) for n in range(150)]
PAGES += [
    (None, None, None),
    (200, "a\r\nb", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    (201, "long", random_text("long", 600_000)),
    PAGES[7],
]


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "primary"
    pages = add_conflicting_columns(table(SCHEMA, *PAGES)).repartition(3)
    return archive_dir, write_warc(pages, str(archive_dir), CAPTURED_AT)


def list_file_names(directory):
    return sorted(path.name for path in directory.iterdir())


def write_corrupted_copy(archive, target_dir, file_name, record_no):
    archive_dir, index = archive
    entry = index.filter(f"file = '{file_name}' AND record_no = {record_no}").first()
    data = bytearray(
        (shutil.copytree(archive_dir, target_dir) / file_name).read_bytes()
    )
    data[entry.offset + entry.length // 2] ^= 1
    (target_dir / file_name).write_bytes(data)
    return str(target_dir)


def test_warc_round_trip_preserves_pages(spark, archive):
    archive_dir, index = archive
    first, *_ = list_file_names(archive_dir)
    assert gzip.decompress((archive_dir / first).read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    )
    assert collect_sorted_rows(
        index_warc(spark, str(archive_dir))
    ) == collect_sorted_rows(index.drop("page"))
    records = read_warc(index, str(archive_dir)).collect()
    expected = [
        ((url or "about:blank").replace("\r\n", "%0A"), (html or "").encode())
        for _, url, html in PAGES
    ]
    assert sorted(
        (row.headers["WARC-Target-URI"], row.body) for row in records
    ) == sorted(expected)
    assert all(int(row.headers["Content-Length"]) == len(row.body) for row in records)
    assert {row.headers["WARC-Date"] for row in records} == {"2024-01-02T03:04:05Z"}


def test_existing_archive_is_not_overwritten(archive):
    with pytest.raises(InputError):
        write_warc(table(SCHEMA), str(archive[0]), CAPTURED_AT)


def test_merkle_comparison_traverses_only_corrupted_branch(archive, tmp_path):
    archive_dir, index = archive
    _, second, _ = list_file_names(archive_dir)
    replicas = {
        "primary": str(archive_dir),
        "mirror": write_corrupted_copy(archive, tmp_path / "mirror", second, 27),
    }
    forest = MerkleForest.build(index.union(index), replicas, fan_out=4)
    assert (
        forest.roots().count() == 9
        and forest.roots().select("sha256").distinct().count() == 4
    )
    assert [collect_sorted_rows(level) for level in forest.mismatches()] == [
        [("mirror", second, node)] for node in (0, 1, 6, 27)
    ]
    assert collect_sorted_rows(
        read_warc(index, replicas["mirror"]).filter("body IS NULL"), "file", "record_no"
    ) == [(second, 27)]


def test_reports_truncated_missing_and_appended_files(archive, tmp_path, as_if_huge):
    archive_dir, index = archive
    first, second, third = list_file_names(archive_dir)
    entries = {(row.file, row.record_no): row for row in index.collect()}
    (tmp_path / first).write_bytes(
        (archive_dir / first).read_bytes()[: entries[first, 40].offset + 5]
    )
    (tmp_path / second).write_bytes((archive_dir / second).read_bytes() + b"extra")
    (tmp_path / "stray.warc.gz").write_bytes(b"abc")
    replicas = {
        "broken": str(tmp_path),
        "flipped": write_corrupted_copy(archive, tmp_path / "flipped", third, 0),
    }

    unreadable = table(f"{INDEX_SCHEMA}, page string", (first, None, 0, 1, None, None))
    audit_df = audit_replicas(
        add_conflicting_columns(index.union(unreadable)), replicas
    )
    missing_records = [
        (file, n) for file, n in entries if file == third or (file == first and n >= 40)
    ]
    expected = dict.fromkeys(entries, ([], None)) | dict.fromkeys(
        missing_records, (["broken"], "flipped")
    )
    expected |= {(third, 0): (["broken", "flipped"], None), (first, None): (None, None)}
    assert {
        (row.file, row.record_no): (row.damaged_in, row.restore_from)
        for row in audit_df.collect()
    } == expected
    assert conflicting_columns_preserved(audit_df)
    expected_ranges = [
        ("broken", second, (archive_dir / second).stat().st_size, 5),
        ("broken", "stray.warc.gz", 0, 3),
    ]
    assert (
        collect_sorted_rows(find_unindexed_ranges(index, replicas)) == expected_ranges
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_dir = str(tmp_path / "empty")
    index = write_warc(table(SCHEMA), archive_dir, CAPTURED_AT)
    assert (
        audit_replicas(index, {"only": archive_dir}).isEmpty()
        and index_warc(spark, archive_dir).isEmpty()
    )
