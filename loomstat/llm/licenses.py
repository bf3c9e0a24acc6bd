"""Licence detection by sentence matching (after German, Manabe and Inoue, 2010), using built-in Spark functions.

The legal sentences in each text are normalised and mapped to known sentence IDs. Ordered rules then match each
licence's sequence of IDs. A scan makes a single pass over the texts and requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from loomstat.functions.text import empty_if_null
from loomstat.llm import license_rules
from loomstat.llm.expressions import let
from loomstat.llm.license_rules import (
    CATEGORIES,
    SYNONYM_PATTERNS,
    COPYRIGHT_SENTENCES,
    LicenseRule,
)
from loomstat.llm.tables import expand_struct

UNKNOWN_SENTENCE = "unknown"

# Split at terminal punctuation (except in 'v.'), at a line-ending colon, at a line with no letters or digits, and
# before a line that starts with a notice. Other line breaks are treated as line wrapping.
_SENTENCE_BREAK = (
    r"[.!?](?<!\bv\.)\s|:[ \t\r]*+\n"
    r"|\n[^\p{L}\p{N}\n]*+(?:\n|(?=spdx-|licen[sc]e:|all rights|copyright \W*+(?:c\W++)?\d))"
)


@dataclass(frozen=True)
class LicenseScanner:
    """Detects licences. ``sentences`` maps IDs to regexes, ``stems`` select legal text, and ``rules`` apply in order."""

    sentences: Mapping[str, str] = field(
        default_factory=license_rules.SENTENCE_PATTERNS.copy
    )
    rules: Sequence[LicenseRule] = license_rules.RULES
    stems: Sequence[str] = license_rules.LEGAL_STEMS

    def scan(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``sentence_ids``, the sorted distinct ``licenses`` and their most restrictive ``license_category``.

        If no licence matches, the category is 'unrecognised' for texts with legal sentences and 'none' otherwise,
        including for null and empty texts. Each row is scanned independently, without deduplication.
        """
        sentence_ids = let(lower(empty_if_null(text_col)), self._sentence_ids)
        return expand_struct(docs, let(sentence_ids, self._apply_rules))

    def _is_legal(self, lower_text: Column) -> Column:
        return reduce(
            lambda acc, stem: acc | lower_text.contains(stem), self.stems, lit(False)
        )

    def _sentence_ids(self, lower_text: Column) -> Column:
        legal_sentences = F.filter(split(lower_text, _SENTENCE_BREAK), self._is_legal)
        sentence_ids = transform(
            legal_sentences,
            lambda sentence: let(_normalize_sentence(sentence), self._identify),
        )
        return when(self._is_legal(lower_text), sentence_ids).otherwise(array())

    def _identify(self, sentence: Column) -> Column:
        matches = (
            when(sentence.rlike(pattern), sentence_id)
            for sentence_id, pattern in self.sentences.items()
        )
        return coalesce(*matches, lit(UNKNOWN_SENTENCE))

    def _apply_rules(self, ids: Column) -> Column:
        """Encode the sentence IDs as one string and apply the rules in order, masking the IDs each rule matches."""

        def apply_rule(state: Column, rule: Column) -> Column:
            without_copyright = replace(
                state.left,
                concat(lit(_encode_sentence_ids(COPYRIGHT_SENTENCES)), rule.sequence),
                lit("<>"),
            )
            remaining = replace(without_copyright, rule.sequence, lit("<>"))
            matched = array_append(state.matched, rule)
            next_state = struct(remaining.alias("left"), matched.alias("matched"))
            return when(state.left.contains(rule.sequence), next_state).otherwise(state)

        def build_result(matched: Column) -> Column:
            strictest = get(lit(list(CATEGORIES)), array_max(matched["strictness"]))
            return struct(
                ids.alias("sentence_ids"),
                sort_array(array_distinct(matched["license"])).alias("licenses"),
                coalesce(
                    strictest, when(size(ids) > 0, "unrecognised"), lit("none")
                ).alias("license_category"),
            )

        rules = array(*map(_rule_literal, self.rules))
        encoded_ids = concat(lit("<"), array_join(ids, "><"), lit(">"))
        initial_state = struct(
            encoded_ids.alias("left"), F.slice(rules, 1, 0).alias("matched")
        )
        return aggregate(
            rules, initial_state, apply_rule, lambda state: build_result(state.matched)
        )


def _normalize_sentence(sentence: Column) -> Column:
    """Reduce a sentence to single-spaced words and numbers, and replace synonyms with their canonical form."""
    cleaned = trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return reduce(
        lambda text, synonym: regexp_replace(text, *synonym),
        SYNONYM_PATTERNS.items(),
        cleaned,
    )


def _encode_sentence_ids(sentence_ids: str) -> str:
    return "".join(f"<{sentence_id}>" for sentence_id in sentence_ids.split())


def _rule_literal(rule: LicenseRule) -> Column:
    return struct(
        lit(rule.license).alias("license"),
        lit(CATEGORIES.index(rule.category)).alias("strictness"),
        lit(_encode_sentence_ids(rule.sentences)).alias("sequence"),
    )
