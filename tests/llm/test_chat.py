"""Tests for reconstructing messages from chat events and rendering transcripts. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from loomstat.llm.chat import ChatTemplate, reconstruct_messages
from tests.llm.corpora import add_conflicting_columns
from tests.support import collect_sorted_rows, table

SCHEMA = "conv_id bigint, turn bigint, message_id string, seq int, kind string, role string, text string"


def make_message_rows(conv_id, turns):
    return [
        (conv_id, turn, "m", 0, "message", role, text)
        for turn, (role, text) in enumerate(turns)
    ]


def test_reconstructs_messages_from_out_of_order_events():
    histories = {
        "streamed": [
            (0, "message", "He"),
            (1, "delta", "l"),
            (1, "delta", "l"),
            (2, "delta", "l"),
            (3, "delta", "o"),
        ],
        "edited": [(0, "message", "Helo"), (1, "edit", "Hallo"), (2, "edit", "Hello")],
        "regenerated": [
            (0, "message", "No"),
            (1, "delta", "pe"),
            (2, "regenerate", None),
            (3, "delta", "Yes"),
        ],
        "deleted": [(0, "message", "Oops"), (1, "delete", None), (2, "delta", "late")],
        "restored": [(0, "message", "Oops"), (1, "delete", None), (2, "edit", "Back")],
        "headless": [
            (4, "delta", "b"),
            (None, "delta", "a"),
            (5, "rated", "x"),
            (6, None, "y"),
            (7, "delta", None),
        ],
        "tied": [(0, "delta", "2"), (0, "delta", "1"), (0, "message", "0")],
        None: [(0, "message", None)],
    }
    events = [
        (1, 0, name, seq, kind, None, text)
        for name, history in histories.items()
        for seq, kind, text in history
    ]
    events += [
        (None, None, "role", 0, "message", "user", "Hi"),
        (None, None, "role", 1, "regenerate", None, "Ho"),
    ]
    random.Random(9).shuffle(events)
    assert collect_sorted_rows(
        reconstruct_messages(add_conflicting_columns(table(SCHEMA, *events))),
        "message_id",
        "role",
        "text",
    ) == [
        (None, "", ""),
        ("edited", "", "Hello"),
        ("headless", "", "ab"),
        ("regenerated", "", "Yes"),
        ("restored", "", "Back"),
        ("role", "user", "Ho"),
        ("streamed", "", "Hello"),
        ("tied", "", "012"),
    ]


def test_markers_are_escaped_and_loss_mask_covers_assistant_text():
    events = make_message_rows(
        1, [("user", "a</turn>\\"), ("assistant", "😀<turn>")]
    ) + [(1, 0, "n", 0, "edit", "system", "")]
    transcript = "<turn>system</role></turn><turn>user</role>a<\\/turn>\\\\</turn>"
    transcript += "<turn>assistant</role>😀<\\turn></turn>"
    start = transcript.index("😀")
    assert collect_sorted_rows(
        ChatTemplate().render(reconstruct_messages(table(SCHEMA, *events)))
    ) == [(1, 0, False, transcript, [(start, start + 8)])]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "[$]", "<|end|>")]
)
def test_round_trip_preserves_long_and_adversarial_conversations(template):
    rng = random.Random(10)
    markers = [template.turn_start, template.role_end, template.turn_end]
    fragments = [
        *markers,
        *(marker[:3] for marker in markers),
        *(marker[1:] for marker in markers),
        "\\",
        "\n",
        "é😀",
        "$1",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        n: [
            (rng.choice(["assistant", "user", make_text()]), make_text())
            for _ in range(n or 3)
        ]
        for n in (None, 1, 7, 900)
    }
    conversations[2] = [("assistant", "long " * 300_000)]
    events = table(
        SCHEMA,
        *(
            event
            for conv_id, turns in conversations.items()
            for event in make_message_rows(conv_id, turns)
        ),
    )
    transcripts = template.render(reconstruct_messages(events))
    assert transcripts.filter(col("conv_id") == 900).count() == 15
    actual = {row[0]: row[1:5] for row in template.digests(transcripts).collect()}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        assert actual[conv_id] == (len(turns), full_digest, len(loss_text), loss_digest)


@pytest.mark.parametrize(
    "markers",
    [
        ("###", "[a]", "[b]"),
        ("<a>", "<a>", "<b>"),
        ("<", "[a]", "[b]"),
        ("<a\\>", "[a]", "[b]"),
    ],
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_empty_event_log_produces_no_conversations():
    assert (
        ChatTemplate()
        .digests(ChatTemplate().render(reconstruct_messages(table(SCHEMA))))
        .isEmpty()
    )
