"""Edge-case variants of the smallest sample tables. All injected values are synthetic."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_FINITE = [None, math.nan, math.inf, -math.inf]
TEXTS = [
    None,
    "",
    " \t ",
    "?!",
    'Say "hi", back\\slash\r\nand | a\tbar. Two!  Three?\nFour.',
    "Ünï\u0301code\u00a0雲石 🙂 x_1 A",
    "nov riz nov riz nov riz nov",
]
SCRAPED_NUMBERS = [
    None,
    "",
    " 12 ",
    "1e3",
    "-.5",
    "7.",
    "1,299",
    "NaN",
    "1e999",
    "12\n",
    "\t3",
    "٣",
    "9223372036854775807",
]
GENOTYPE_LINES = [
    "",
    " \t",
    "#x",
    " #x",
    "rs1\t01\t5\tAA",
    "rs1\t1\t00\tAA",
    "RS1\t1\t5\tAA",
    "rs1\tmt\t5\tdi \r",
    "i2\tX\t5\tID",
    "  rs1 \t \x0by  \t\f5\t\r a ",
    "rs1\t1\t5\tA  A",
    "r s1\t1\t5 5\tAA",
]

# Values injected into 10% of the rows, by table and column.
EDGE_CASE_VALUES = {
    "interactions": {
        "user_id": [None],
        "content_id": [None, -3],
        "created_at": [
            datetime(2024, 3, 2),
            datetime(2024, 4, 1),
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 4, 9, 6),
        ],
        "is_favorite": [None],
        "rating": [math.nan, 3.5, 5.0],
        "shared_by": [1, -7],
        "test_variant": [None, "unknown", "A"],
        "latency_s": [*NON_FINITE, 0.1, 5.0],
    },
    "content_catalog": {
        "title": TEXTS,
        "description": TEXTS,
        "category": [None, ""],
        "like_count": [None, -4],
        "total_interactions": [None, 0],
    },
    "product_listings": {
        "product_name": [*TEXTS, "é" * 300],
        "sub_category": [None, ""],
        "ratings": SCRAPED_NUMBERS,
        "no_of_ratings": SCRAPED_NUMBERS,
        "listed_on": [None, "2023-02-29", "2024-2-3", "2024-02-29 ", "2024-02-29"],
    },
    "credit_applicants": {
        "amount": [None, -501, 2_000_000_000],
        "age": [None, -1],
        "own_res": [None, 2],
        "purpose": [None, "", "it's, \\odd\n", "?"],
        "bureau_score": [*NON_FINITE, 0.07, 0.29, 1.0, -0.5],
        "response": [None, 2],
    },
    "housing_blocks": {
        "longitude": [None, math.nan, 500.0],
        "median_income": [None, math.nan],
        "area_type": [None, "", "a,b"],
    },
    "voted_sentences": {
        "sentence": TEXTS,
        "up_votes": [None, 9],
        "accents": ["unknown", ""],
        "sense_id": [None, -1],
    },
    "taggings": {"taggable_type": ["Content ", "content"]},
    "genotype_lines": {"raw_line": GENOTYPE_LINES},
    "marker_panel": {
        "clinical_json": [
            None,
            "[1]",
            '{"significance": null}',
            '{"significance": "a\\u00e9\\n"}',
        ]
    },
    "starred_repos": {
        "readme": [
            *TEXTS,
            "A: 1\n\nA: 2:3\n\n\n: x\n\n Here are\nHere are\nQ: Q: why\n Question:\n",
        ],
        "topics": [None, [None, "a", "a"]],
    },
    "glyph_images": {
        "class_label": [None, 11],
        "pixels": [None, [], [None] * 784, [0] * 784],
        "features": [None, [1.0], [0.0] * 32, [math.nan, None, math.inf, 1e4] * 8],
    },
    "embeddings": {
        "embedding": [None, [0.0] * 64, [1.0] * 64, [2.0] * 64, [None, math.nan] * 32],
        "label": [None],
    },
    "documents": {"text": [*TEXTS, "🙂" * 501]},
    "pages": {"html": [None, "", "<p></p>", "<P>a<!-- <p>"], "url": [None]},
    "events": {"ts": [None], "value": NON_FINITE},
    "orders": {"o_custkey": [None, -1]},
}
# Column to skew in each table: a third of the rows get the same value.
SKEWED_COLUMNS = {
    "interactions": "user_id",
    "voted_sentences": "sentence",
    "housing_blocks": "median_age",
    "embeddings": "embedding",
}
# Deduplication keys for the tables that may contain duplicate rows.
DEDUP_KEYS = {
    "interactions": ["interaction_id"],
    "product_listings": ["listing_id", "crawl"],
    "starred_repos": ["user_login", "repo_id"],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Copy every table, injecting edge-case values, key skew and duplicate rows where configured."""
    rng = random.Random(7)
    for path in sorted(Path(source_dir).glob("*.parquet")):
        table = pq.read_table(path)
        if path.stem in EDGE_CASE_VALUES:
            table = pa.Table.from_pylist(
                _inject_edge_cases(table.to_pylist(), path.stem, rng), table.schema
            )
        pq.write_table(table, target_dir / path.name)
    return str(target_dir)


def write_truncated_tables(source_dir: str, target_dir: Path, n_rows: int) -> str:
    """Copy the first `n_rows` rows of each table, keeping the fixed-size lexicon and marker panel in full."""
    for path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem in ("lexicon", "marker_panel") else table[:n_rows],
            target_dir / path.name,
        )
    return str(target_dir)


def _inject_edge_cases(
    rows: list[dict], table_name: str, rng: random.Random
) -> list[dict]:
    if table_name in DEDUP_KEYS:
        rows = list(
            {
                tuple(row[key] for key in DEDUP_KEYS[table_name]): row for row in rows
            }.values()
        )
    if skewed_column := SKEWED_COLUMNS.get(table_name):
        for row in rng.sample(rows, len(rows) // 3):
            row[skewed_column] = rows[0][skewed_column]
    for column, values in EDGE_CASE_VALUES[table_name].items():
        for index, row in enumerate(
            rng.sample(rows, max(len(rows) // 10, len(values)))
        ):
            row[column] = values[index % len(values)]
    return (
        rows + rng.choices(rows, k=len(rows) // 10)
        if table_name in DEDUP_KEYS
        else rows
    )
