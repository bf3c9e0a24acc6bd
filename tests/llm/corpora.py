"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

# Names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "Key_",
    "found",
    "packed",
    "count",
    "size",
    "id",
    "data",
    "start",
    "place",
    "weight",
    "a.b `c",
)


def random_words(seed: int | str, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words of three to eight letters."""
    rng = random.Random(seed)
    return [_encode_as_word(rng.randrange(vocab_size)) for _ in range(n_words)]


def random_text(seed: int | str, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of space-separated synthetic words."""
    return " ".join(random_words(seed, n_words, vocab_size))


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return table("doc_id bigint, text string", *enumerate(texts))


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, using its name as the value."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def conflicting_columns_preserved(result: DataFrame) -> bool:
    """Return whether ``result`` is non-empty and the columns from ``add_conflicting_columns`` are unchanged."""
    rows = result.collect()
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def _encode_as_word(word_id: int) -> str:
    return (
        "".join("abcdefghijklmnopqrst"[word_id // 20**power % 20] for power in range(3))
        + "uvwxy"[: word_id % 6]
    )
