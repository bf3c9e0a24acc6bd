"""Reconstruct conversations from event logs and render them as training text with a loss mask.

A log has one row per event: ``conv_id``, the ``turn`` and ``message_id`` it applies to, its sequence number
``seq``, its ``kind``, and a ``role`` and ``text``. The event kinds are:

=========== =====================================================================
message     creates a message with this text
delta       appends streamed text to the message
edit        replaces the message text
regenerate  discards the text streamed so far and restarts with this text
delete      deletes the message until a later message, edit or regenerate event
=========== =====================================================================

A transcript is split into parts that each cover a range of turns, so even a conversation with millions of turns is
reconstructed and rendered in parallel, into rows of bounded size. ``is_split`` flags the conversations that have
more than one part.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    floor,
    last,
    lit,
    rank,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from loomstat.functions.text import empty_if_null
from loomstat.llm.expressions import SPANS_TYPE
from loomstat.operators.joins import group_key, join_lookup

EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
RESTARTING_KINDS = ("message", "edit", "regenerate", "delete")

_PART = ("conv_id", "part", "is_split")
_DIGEST_FIELDS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_DIGESTS_PER_BATCH = 4096


def reconstruct_messages(events: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Return each message's final state: its conversation and part, ``turn``, ``message_id``, ``role`` and ``text``.

    A message is built from its latest restart event and subsequent deltas, and takes the last non-null role. Events
    delivered more than once are deduplicated. Ties on ``seq`` are broken by ordering restarts before deltas, then by
    kind, text and role; a null ``seq`` sorts first. Events with a null or unknown kind are ignored. Null texts and
    roles become empty strings, and null is treated as a regular conversation, turn or message id.
    """
    kind = col("kind")
    valid_events = events.select(*EVENT_COLUMNS).where(
        kind.isin("delta", *RESTARTING_KINDS)
    )
    keyed = valid_events.withColumns(
        {"part": floor(col("turn") / turns_per_part), "key": group_key(["conv_id"])}
    )
    split_keys = (
        keyed.select("key", "part").distinct().groupBy("key").count().where("count > 1")
    )
    flagged = join_lookup(keyed, split_keys, ["key"], "left").withColumn(
        "is_split", col("count").isNotNull()
    )
    partitioned = flagged.repartition("conv_id", "part")

    message_keys = [*_PART, "turn", "message_id"]
    window = Window.partitionBy(*message_keys).orderBy(
        "seq", kind == "delta", "kind", "text", "role"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.withColumns(
        {"step": row_number().over(window), "rank": rank().over(window)}
    )
    deduplicated = ranked.where("step = rank").withColumns(
        {
            "restart": F.max(when(kind != "delta", struct("step", "kind"))).over(
                unbounded_window
            ),
            "last_role": last("role", ignorenulls=True).over(unbounded_window),
        }
    )
    active = deduplicated.where(
        "restart IS NULL OR (step >= restart.step AND restart.kind != 'delete')"
    )
    text = array_join(sort_array(collect_list(struct("step", "text")))["text"], "")
    return active.groupBy(*message_keys).agg(
        empty_if_null(first("last_role")).alias("role"), text.alias("text")
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after a marker's first character.
    Any marker in a transcript therefore comes from the template, and the original text can be restored.
    """

    turn_start: str = "<turn>"
    role_end: str = "</role>"
    turn_end: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        suffixes = {
            marker[start:]
            for marker in self._markers
            for start in range(1, len(marker))
        }
        pairs = [
            *itertools.permutations(self._markers, 2),
            *itertools.product(suffixes, self._markers),
        ]
        if any(len(marker) < 2 or "\\" in marker for marker in self._markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        if any(
            left.startswith(right) or right.startswith(left) for left, right in pairs
        ):
            raise ValueError("markers must not overlap themselves or each other")

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers in the text."""
        marker_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self._markers
        )
        return regexp_replace(text, rf"\\|{marker_pattern}", r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Restore the original text; the inverse of ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, messages: DataFrame) -> DataFrame:
        """Render reconstructed messages into a ``transcript`` and its ``loss_spans`` per ``conv_id`` and ``part``.

        Messages are ordered by turn (nulls last), then by role and text. The spans are code point offsets covering
        the escaped text of each message whose role is in ``loss_roles``.
        """
        header = concat(
            lit(self.turn_start), self.escape(col("role")), lit(self.role_end)
        )
        escaped = messages.withColumns(
            {"header": header, "body": self.escape(col("text"))}
        )
        window = Window.partitionBy(*_PART).orderBy(
            asc_nulls_last("turn"), "role", "text"
        )
        turn_length = F.length("header") + F.length("body") + len(self.turn_end)
        body_end = F.sum(turn_length).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - len(self.turn_end)
        turn = struct("end", concat("header", "body", lit(self.turn_end)).alias("text"))
        span = struct((col("end") - F.length("body")).alias("start"), "end")
        spans = sort_array(collect_list(when(col("role").isin(*self.loss_roles), span)))
        return (
            escaped.withColumn("end", body_end)
            .groupBy(*_PART)
            .agg(
                array_join(sort_array(collect_list(turn))["text"], "").alias(
                    "transcript"
                ),
                spans.cast(SPANS_TYPE).alias("loss_spans"),
            )
        )

    def read_turns(self, transcript: Column) -> Column:
        """Parse a transcript into an array of turns, each with a ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.role_end, 1), self.turn_start, -1
            )
            text = substring_index(turn, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(transcript, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_loss_text(self, transcript: Column, spans: Column) -> Column:
        """Concatenate and unescape the text covered by the loss spans."""
        segments = transform(
            spans,
            lambda span: substring(transcript, span.start + 1, span.end - span.start),
        )
        return self.unescape(array_join(segments, ""))

    def digests(self, transcripts: DataFrame) -> DataFrame:
        """Compute one row of checksums per conversation from rendered transcripts, for validation against the source.

        ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline; ``loss_chars``
        and ``loss_sha256`` cover the text in the loss spans. SHA-256 is sequential, so the parts of a split
        conversation stream through one task, which holds only the running digests. No other rows are shuffled.
        """
        loss_text = self.read_loss_text(col("transcript"), col("loss_spans"))
        parsed = transcripts.withColumns(
            {"turns": self.read_turns(col("transcript")), "loss": loss_text}
        )
        serialized_turns = array_join(
            transform(
                "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
            ),
            "",
        )
        parts = parsed.select(
            *_PART,
            size("turns").alias("n_turns"),
            serialized_turns.alias("listing"),
            "loss",
            F.length("transcript").alias("length"),
        )
        schema = StructType(
            [transcripts.schema["conv_id"], *StructType.fromDDL(_DIGEST_FIELDS)]
        )
        arrow_schema = to_arrow_schema(schema)

        def digest_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(*(values.to_pylist() for values in batch.columns))
            )
            results = (
                _digest_conversation(conv_id, group)
                for conv_id, group in itertools.groupby(rows, itemgetter(0))
            )
            while chunk := list(itertools.islice(results, _DIGESTS_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

        def compute_digests(sorted_df: DataFrame) -> DataFrame:
            return sorted_df.drop("part", "is_split").mapInArrow(
                digest_partition, schema
            )

        split_parts = parts.where("is_split").repartition("conv_id")
        sorted_parts = split_parts.sortWithinPartitions(
            "conv_id", asc_nulls_last("part")
        )
        return compute_digests(parts.where("NOT is_split")).union(
            compute_digests(sorted_parts)
        )


def _digest_conversation(conv_id: object, parts: Iterator[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, n_part_turns, serialized_turns, loss_text, length in parts:
        turns_hash.update(serialized_turns.encode())
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + n_part_turns
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + length
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
