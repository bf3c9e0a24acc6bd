"""Tests for readers and writers. The malformed input files are synthetic."""

import gzip
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loomstat.errors import InputError
from loomstat.sources.dictionary import scan_xml_dictionary
from loomstat.sources.files import (
    DatasetBatch,
    union_batches,
    load_dataset,
    scan_csv,
    scan_json,
    scan_tsv,
)
from loomstat.sources.lines import (
    scan_genotype_files,
    scan_labeled_lines,
    scan_word_vectors,
)
from loomstat.sources.sinks import (
    write_csv,
    sink_json,
    sink_parquet,
    write_partitioned_text,
)
from loomstat.sources.versions import KeyedTable, VersionedStore
from tests.support import collect_sorted_rows, table, read_text_files

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "a,b\tc",
    'say "hi"',
    "back\\",
    '\\"',
    "two\r\nlines\n",
    "#not a comment",
    "雲🙂",
]


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(path)


@pytest.fixture
def awkward():
    return table(
        "id bigint, text string",
        *((2**62 + index, value) for index, value in enumerate(EDGE_CASE_TEXTS)),
    )


def test_delimited_and_json_round_trips(spark, awkward, tmp_path):
    write_csv(awkward, f"{tmp_path}/csv")
    write_csv(awkward, f"{tmp_path}/tsv", sep="\t")
    sink_json(awkward, f"{tmp_path}/json", compression="gzip")
    for reader, file_format in (
        (scan_csv, "csv"),
        (scan_tsv, "tsv"),
        (scan_json, "json"),
    ):
        assert collect_sorted_rows(
            reader(spark, f"{tmp_path}/{file_format}", awkward.schema)
        ) == collect_sorted_rows(awkward)


def test_csv_infers_schema_unless_all_strings_is_set(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", "n,x\r\n1,\r\n2,0.5\r\n")
    assert collect_sorted_rows(scan_csv(spark, path)) == [(1, None), (2, 0.5)]
    assert collect_sorted_rows(scan_csv(spark, path, all_strings=True)) == [
        ("1", None),
        ("2", "0.5"),
    ]


def test_sink_does_not_overwrite_existing_output(awkward, tmp_path):
    sink_parquet(awkward, f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        sink_parquet(awkward, f"{tmp_path}/table")


def test_partitioned_text_preserves_order_across_files(spark, tmp_path):
    lines_df = spark.range(300).select(
        (col("id") % 10 == 0).alias("rare"),
        "id",
        col("id").cast("string").alias("line"),
    )
    write_partitioned_text(lines_df, f"{tmp_path}/out", "rare", "line", ["id"])
    assert len(list((tmp_path / "out/rare=false").glob("part-*"))) > 1
    assert read_text_files(tmp_path / "out/rare=false").split() == [
        str(row_id) for row_id in range(300) if row_id % 10
    ]


def test_partition_values_are_escaped_to_ascii_without_collisions(tmp_path):
    users_df = table(
        "user string, line string", *((name, name) for name in ("é", "~C3~A9", "a/b"))
    )
    write_partitioned_text(users_df, f"{tmp_path}/out", "user", "line", [])
    text_by_partition = {
        path.name: read_text_files(path) for path in (tmp_path / "out").glob("user=*")
    }
    assert text_by_partition == {
        "user=~C3~A9": "é\n",
        "user=~7EC3~7EA9": "~C3~A9\n",
        "user=a~2Fb": "a/b\n",
    }


def test_load_dataset_rejects_invalid_inputs(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", "a\n1\n")
    error_cases = {
        "unsupported file type 'xlsx'": (path, "xlsx"),
        "no input found": (f"{tmp_path}/absent", "csv"),
        "is empty": (write_file(tmp_path / "empty.csv", ""), "csv"),
        "missing required columns: b, c": (path, "csv", None, ["a", "b", "c"]),
    }
    for message, args in error_cases.items():
        with pytest.raises(InputError, match=message):
            load_dataset(spark, *args)


def test_batches_are_unioned_by_column_name(spark, tmp_path):
    batches = [
        DatasetBatch(
            write_file(tmp_path / "a.json", '[{"id": 1,\n"title": ""}, {"id": 2}]'),
            "json",
        ),
        DatasetBatch(
            write_file(
                tmp_path / "b.json.gz", gzip.compress(b'{"name": "old", "id": 3}')
            ),
            "json_gz",
            renames={"name": "title"},
        ),
        DatasetBatch(write_file(tmp_path / "c.jsonl", ""), "jsonl", "id bigint"),
    ]
    assert collect_sorted_rows(union_batches(spark, batches)) == [
        (1, "", "json"),
        (2, None, "json"),
        (3, "old", "json_gz"),
    ]


def test_xml_dictionary(spark, tmp_path):
    xml = """<d><entry><word>a</word><sense><definition> x &amp; &lt;y&gt; </definition><example>é</example></sense>
        <sense><definition/><example> </example></sense><sense/></entry><entry><word>b</word></entry></d>"""
    senses_df = scan_xml_dictionary(spark, write_file(tmp_path / "good.xml", xml))
    assert collect_sorted_rows(senses_df) == [
        ("a", 1, "x & <y>", ["é"]),
        ("a", 2, None, []),
        ("a", 3, None, []),
    ]
    with pytest.raises(Exception, match="broken.xml"):
        scan_xml_dictionary(
            spark,
            write_file(
                tmp_path / "broken.xml", "<d><entry><word>a</sense></entry></d>"
            ),
        ).collect()


def test_parses_labeled_lines_and_word_vectors(spark, tmp_path):
    labeled_df = scan_labeled_lines(
        spark,
        write_file(tmp_path / "a.txt", "x . 1\ny\nx . 2 . 3\n"),
        ["word", "label"],
        ".",
    )
    assert collect_sorted_rows(labeled_df, "word", "label", "reason") == [
        ("x", "1", None),
        ("x", "2", "fields"),
        ("y", None, "fields"),
    ]
    vectors_df = scan_word_vectors(
        spark,
        write_file(tmp_path / "v.txt", "a 1 2\nnew york 0.5 -1 \nshort 1\nbad 1 x\n"),
        2,
    )
    assert collect_sorted_rows(vectors_df) == [
        ("a", [1, 2]),
        ("bad", [1, None]),
        ("new york", [0.5, -1]),
    ]


def test_genotype_reader_parses_sample_id_from_path(spark, tmp_path):
    write_file(tmp_path / "cohort/sample_7.txt", "a\tb\r\n")
    write_file(tmp_path / "cohort/sample_id=-8/part-0.txt", "c\rd\n")
    assert collect_sorted_rows(scan_genotype_files(spark, f"{tmp_path}/cohort")) == [
        (-8, "c\rd"),
        (7, "a\tb\r"),
    ]
    with pytest.raises(InputError, match="no input found"):
        scan_genotype_files(spark, f"{tmp_path}/absent")
    with pytest.raises(Exception, match="no sample id"):
        scan_genotype_files(
            spark, write_file(tmp_path / "anonymous.txt", "a\n")
        ).collect()


def test_latest_ignores_unpublished_versions(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(InputError, match="nothing has been stored"):
        store.latest()
    published_dir = store.new_folder()
    store.publish(published_dir)
    table("x int", 1).write.parquet(f"{store.new_folder()}/first_of_two_parts")
    assert store.latest().endswith(published_dir)


def test_keyed_table_upserts_compacts_and_skips_replayed_batches(spark, tmp_path):
    counts = KeyedTable(
        spark,
        str(tmp_path),
        "key string, n bigint",
        ["key"],
        [F.sum("n").alias("n")],
        compact_every=2,
    )
    assert collect_sorted_rows(counts.read()) == []
    for batch_id in (0, 1, 1, 2, 0, 3):
        counts.upsert(
            table("key string, n int", ("all", 1), (None, 1), (f"only {batch_id}", 1)),
            batch_id,
        )
    assert collect_sorted_rows(counts.read()) == [
        (None, 4),
        ("all", 4),
        *((f"only {batch_id}", 1) for batch_id in range(4)),
    ]
    assert {file.split("/")[-2][:11] for file in counts.read().inputFiles()} == {
        "v0000000003"
    }


def test_compaction_does_not_rewrite_older_tiers(spark, tmp_path):
    counts = KeyedTable(
        spark, str(tmp_path), "key int, n bigint", ["key"], [F.sum("n").alias("n")]
    )
    for batch_id in range(40):
        counts.upsert(table("key int, n int", (batch_id, 1)), batch_id)
    assert collect_sorted_rows(counts.read()) == [
        (batch_id, 1) for batch_id in range(40)
    ]
    assert [
        spark.read.parquet(str(version_dir)).count()
        for version_dir in (tmp_path / "tier1").iterdir()
    ] == [16, 16]
    shutil.copytree(tmp_path / "tier1", tmp_path / "expired/tier1")
    compacted_counts = KeyedTable(
        spark,
        f"{tmp_path}/expired",
        "key int, n bigint",
        ["key"],
        [F.sum("n").alias("n")],
    )
    assert compacted_counts.read().count() == 32
