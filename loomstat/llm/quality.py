"""Quality filters with cutoffs calibrated on labelled documents to bound the false rejection rate.

Uses only built-in Spark functions. Computing text metrics requires no shuffle, and calibration reads only counts
aggregated by stratum, rule and score.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    expr,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    log,
    map_from_entries,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from loomstat.functions.columns import ColumnLike, column
from loomstat.functions.numbers import zero_if_null
from loomstat.functions.text import empty_if_null
from loomstat.llm.expressions import WORD_PATTERN, let, extract_words
from loomstat.llm.tables import (
    skew_aware_join,
    key_columns,
    row_key,
    expand_struct,
    anti_join_by_key,
)
from loomstat.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# SQL expressions over the text metrics that give a score from 0 to 1. Higher is worse.
DEFAULT_RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_phrases": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}

_PHRASE_WORDS = 3
_POSITION_BITS = 32
# Rounding limits each rule to 1,001 distinct scores, regardless of the number of labelled documents.
_SCORE_DECIMALS = 3


def compute_text_metrics(text: ColumnLike) -> Column:
    """Return a struct of the counts used by the quality rules. All are 0 for null or blank text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts matches of ``SYMBOL_PATTERN``. ``n_lines``
    counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words``
    counts words in three-word phrases that occur more than once, including the first occurrence.
    """
    text = empty_if_null(text)

    def build_metrics(parts: Column) -> Column:
        counts = (
            size(parts.words),
            length(array_join(parts.words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(parts.lines),
            size(parts.lines) - size(array_distinct(parts.lines)),
            when(
                size(parts.words) > _PHRASE_WORDS,
                _words_in_repeated_phrases(parts.words),
            ).otherwise(0),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(TEXT_METRICS, counts)
            )
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        struct(extract_words(text).alias("words"), lines.alias("lines")), build_metrics
    )


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count the words in repeated phrases. Sorting finds duplicates in O(n log n) however repetitive the text is.

    Integers sort much faster than strings, so each phrase is first packed into one integer, with its hash in the high
    bits and its position in the low bits. Only phrases with matching hashes are built as strings and sorted again.
    """

    def get_phrase_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_PHRASE_WORDS)]

    def pack_phrase(start: Column) -> Column:
        return shiftleft(xxhash64(*get_phrase_words(start)), _POSITION_BITS) + start

    def unpack_phrase(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_phrase_words(start)).alias("phrase"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_PHRASE_WORDS)),
        )
        return aggregate(increments, lit(0), lambda total, n_words: total + n_words)

    packed_phrases = transform(
        sequence(lit(0), size(words) - _PHRASE_WORDS), pack_phrase
    )
    candidates = _filter_duplicate_entries(
        packed_phrases, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeated = _filter_duplicate_entries(
        transform(candidates, unpack_phrase), lambda entry: entry.phrase
    )
    return let(sort_array(repeated["start"]), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. The key must be a prefix of the entries' sort order."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                key_func(get(sorted_entries, i + offset)) == key_func(entry)
                for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_duplicates)


def max_allowed_errors(n_trials: Column, rate: float, alpha: Column) -> Column:
    """Return the maximum errors in ``n_trials`` that still certify an error rate below ``rate``.

    This is the largest k for which the exact binomial CDF at ``rate`` is at most the significance level ``alpha``,
    or -1 if even zero errors would not be significant.
    """

    def add_term(state: Column, k: Column) -> Column:
        cdf = state.total + exp(state.log_term)
        log_next = (
            state.log_term + log((n_trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        )
        max_errors = when(cdf <= alpha, k).otherwise(state.best)
        return struct(
            log_next.alias("log_term"), cdf.alias("total"), max_errors.alias("best")
        )

    log_first = (n_trials * math.log1p(-rate)).alias("log_term")
    initial_state = struct(
        log_first, lit(0.0).alias("total"), lit(-1).cast("bigint").alias("best")
    )
    return aggregate(sequence(lit(0), floor(n_trials * rate)), initial_state, add_term)[
        "best"
    ]


@dataclass(frozen=True)
class QualityRules:
    """Filters documents with two fixed base rules, plus ``rules`` whose cutoffs are calibrated per stratum.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty texts), or if more
    than ``max_repeat_percent`` of its words are in repeated phrases. The guarantee covers good texts that pass the
    base rules: with probability ``confidence`` over the labelled sample, the combined false rejection rate of all
    cutoffs is at most ``max_false_rejection`` in every calibrated stratum simultaneously.

    Setting a rule's cutoff just above its (j + 1)-th highest good score uses j + 1 of the sample's statistically
    equivalent blocks (Tukey, 1947), and the mass of k blocks is bounded by an exact binomial test for k - 1 errors.
    The blocks that the test allows are split equally across rules, and its significance level equally across strata
    (Bonferroni correction). Any looser cutoff preserves the guarantee, so each rule uses the one that maximises its
    gain (bad minus good documents rejected), preferring the loosest on ties. Rules with no gain are disabled.

    A stratum with too few good labels falls back to cutoffs pooled over all strata, whose guarantee holds for the pool
    but not for that stratum. A stratum with no good labels uses only the base rules. Null is treated as a regular
    stratum. Null labels are ignored, documents with conflicting labels are bad, and duplicate rows count once.
    """

    rules: Mapping[str, str] = field(default_factory=DEFAULT_RULES.copy)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_words: int = 50
    max_repeat_percent: int = 50
    id_col: str = "doc_id"
    text_col: str = "text"
    stratum_col: str = "lang"
    label_col: str = "quality"

    def __post_init__(self):
        if not (
            self.rules
            and 0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
        ):
            raise ValueError(
                "give at least one rule, a false rejection rate in (0, 1) and a confidence in (0.5, 1)"
            )

    def cutoffs(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the ``n_good`` label count, ``calibration`` and active rule ``cutoffs`` for each ``stratum``.

        ``calibration`` is 'stratum', 'pooled' or 'none'. In ``labels``, 0 means bad and any other value means good.
        """
        calibrated = self._calibrate(self._measure(docs), labels)
        return calibrated.select(
            col("stratum.value").alias("stratum"), "n_good", "calibration", "cutoffs"
        )

    def judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each row's ID, ``text_hash``, metrics, ``base_failed``, ``broken_rules``, ``calibration`` and ``kept``."""
        result_cols = ("base_failed", "broken_rules", "calibration", "kept")
        return self._verdicts(docs, labels).select(
            *key_columns(self.id_col), *TEXT_METRICS, *result_cols
        )

    def keep_passing(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows that pass all rules."""
        rejected = materialize(
            self._verdicts(docs, labels).filter("NOT kept").select("key")
        )
        return anti_join_by_key(docs, row_key(self.id_col, self.text_col), rejected)

    def _verdicts(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        metrics = self._measure(docs)
        joined = skew_aware_join(
            metrics, materialize(self._calibrate(metrics, labels)), ["stratum"]
        )
        violations = F.filter(
            self._scores(),
            lambda entry: entry.score > try_element_at("cutoffs", entry.rule),
        )
        evaluated = joined.withColumn("broken_rules", violations["rule"])
        return evaluated.withColumn(
            "kept", ~col("base_failed") & (size("broken_rules") == 0)
        )

    def _measure(self, docs: DataFrame) -> DataFrame:
        stratum = struct(column(self.stratum_col).alias("value")).alias("stratum")
        texts = docs.select(
            row_key(self.id_col, self.text_col),
            stratum,
            column(self.text_col).alias("text"),
        )
        n_words = col("n_words")
        base_failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return materialize(
            expand_struct(texts, compute_text_metrics("text"))
            .drop("text")
            .withColumn("base_failed", base_failed)
        )

    def _scores(self) -> Column:
        def score_rule(name: str, formula: str) -> Column:
            score = least(greatest(expr(formula).cast("double"), lit(0.0)), lit(1.0))
            return struct(
                lit(name).alias("rule"), F.round(score, _SCORE_DECIMALS).alias("score")
            )

        return array(*(score_rule(*rule) for rule in self.rules.items()))

    def _score_counts(self, metrics: DataFrame, labels: DataFrame) -> DataFrame:
        """Count good and bad documents by ``stratum``, ``rule`` and ``score``. A null stratum marks pooled counts."""
        binary_labels = labels.select(
            column(self.id_col).alias("id"),
            (column(self.label_col).cast("int") != 0).alias("good"),
        )
        doc_labels = (
            binary_labels.dropna().groupBy("id").agg(bool_and("good").alias("good"))
        )
        holdout = (
            metrics.filter("NOT base_failed")
            .join(doc_labels, col("key.id") == col("id"))
            .distinct()
        )
        scored = holdout.select("stratum", "good", inline(self._scores()))
        grouped = scored.groupingSets(
            [["stratum", "rule", "score"], ["rule", "score"]],
            "stratum",
            "rule",
            "score",
        )
        return materialize(
            grouped.agg(
                count_if("good").alias("n_good"), count_if(~col("good")).alias("n_bad")
            )
        )

    def _calibrate(self, metrics: DataFrame, labels: DataFrame) -> DataFrame:
        counts = self._score_counts(metrics, labels)
        n_rules = len(self.rules)
        tested_strata = (
            counts.groupBy("stratum")
            .agg(expr(f"sum(n_good) div {n_rules}").alias("n_good"))
            .filter("n_good > 0")
        )
        alpha = lit((1 - self.confidence) / max(tested_strata.count(), 1))
        n_blocks = (
            max_allowed_errors(col("n_good"), self.max_false_rejection, alpha) + 1
        )
        tested_strata = tested_strata.withColumn(
            "allowance", floor(n_blocks / n_rules) - 1
        )
        best_cutoffs = _select_best_cutoffs(counts, tested_strata)
        certified = materialize(
            best_cutoffs.withColumn("is_certified", col("allowance") >= 0)
        )

        pooled = (
            certified.filter("stratum IS NULL AND is_certified")
            .select("cutoffs")
            .scalar()
        )
        strata = (
            metrics.groupBy("stratum")
            .count()
            .join(certified, "stratum", "left")
            .withColumn("pooled", pooled)
        )
        can_use_pooled = col("n_good").isNotNull() & col("pooled").isNotNull()
        return strata.select(
            "stratum",
            "count",
            zero_if_null("n_good").alias("n_good"),
            when(col("is_certified"), "stratum")
            .when(can_use_pooled, "pooled")
            .otherwise("none")
            .alias("calibration"),
            when(col("is_certified"), col("cutoffs"))
            .when(can_use_pooled, col("pooled"))
            .alias("cutoffs"),
        )


def _select_best_cutoffs(counts: DataFrame, tested_strata: DataFrame) -> DataFrame:
    """Add a ``cutoffs`` map per stratum: the best cutoff of each rule with a positive gain within its ``allowance``."""
    score_window = Window.partitionBy("stratum", "rule").orderBy(desc("score"))
    candidates = counts.select(
        col("stratum").alias("of"),
        "rule",
        F.sum("n_good").over(score_window).alias("lost"),
        F.sum(col("n_bad") - col("n_good")).over(score_window).alias("gain"),
        ((col("score") + lead("score").over(score_window)) / 2).alias("cutoff"),
    )
    is_allowed = col("of").eqNullSafe(col("stratum")) & (
        col("lost") <= col("allowance")
    )
    allowed = tested_strata.join(
        candidates.filter("gain > 0 AND cutoff IS NOT NULL"), is_allowed, "left"
    )
    best = allowed.groupBy(*tested_strata.columns, "rule").agg(
        F.max(struct("gain", "cutoff"))["cutoff"].alias("cutoff")
    )
    entries = collect_list(when(col("rule").isNotNull(), struct("rule", "cutoff")))
    return best.groupBy(*tested_strata.columns).agg(
        map_from_entries(sort_array(entries)).alias("cutoffs")
    )
