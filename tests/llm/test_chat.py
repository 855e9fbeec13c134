# All conversations in this file are synthetic test data.
import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelrisk.llm import chat
from panelrisk.llm.chat import ChatTemplate
from panelrisk.session import configured
from panelrisk.sources.storage import checkpoint
from tests.activity import watching
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, generate_text
from tests.rows import table

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKETS = ("[BEGIN]", "[TEXT]", "[END]")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_reconstructs_messages_from_out_of_order_and_duplicate_events(spark):
    cases = [
        (
            "Hello",
            [
                ("message", "He"),
                ("delta", "l"),
                ("delta", "l"),
                ("delta", None),
                ("delta", "o"),
            ],
        ),
        ("fixed", [("message", "typo"), ("edit", "fixed")]),
        (
            "second try",
            [
                ("message", ""),
                ("delta", "first"),
                ("regenerate", None),
                ("delta", "second try"),
            ],
        ),
        (
            "edited on",
            [("message", "a"), ("delta", "b"), ("edit", "edited"), ("delta", " on")],
        ),
        (
            "no start",
            [("delta", "no"), ("typing", "…"), (None, "?"), ("delta", " start")],
        ),
        ("back", [("message", "gone"), ("delete", None), ("edit", "back")]),
        ("", [("message", None)]),
        (None, [("message", "gone"), ("delete", None), ("delta", "late")]),
    ]
    events = [
        (None, turn, None, seq, kind, "assistant" if seq == 0 else None, text)
        for turn, (_, event_log) in enumerate(cases)
        for seq, (kind, text) in enumerate(event_log)
    ] * 2
    random.Random(1).shuffle(events)
    conflicting_columns = {
        name: F.lit(1) for name in ("message", "step", "head", "part", "end")
    }
    expected = [
        (None, turn, None, "assistant", text)
        for turn, (text, _) in enumerate(cases)
        if text is not None
    ]
    assert_rows_equal(
        chat.reconstruct_messages(
            table(spark, EVENTS_SCHEMA, *events)
            .withColumns(conflicting_columns)
            .repartition(3)
        ),
        expected,
    )


def test_ties_and_null_sequence_numbers(spark):
    steps = [
        (None, "delta", "early"),
        (1, "delta", "b"),
        (1, "delta", "a"),
        (1, "edit", ">"),
        (1, "message", "old"),
    ]
    events = table(
        spark,
        EVENTS_SCHEMA,
        *[(1, 0, 0, seq, kind, None, text) for seq, kind, text in steps],
    )
    assert_rows_equal(chat.reconstruct_messages(events), [(1, 0, 0, "", ">ab")])


def test_renders_text_and_loss_mask(spark):
    turns = [
        (1, 1, "assistant", "😀</s>"),
        (1, 0, "user", "[INST]\\"),
        (1, 2, "assistant", None),
    ]
    text = (
        "<|user|>\n[\\INST]\\\\</s>\n<|assistant|>\n😀<\\/s></s>\n<|assistant|>\n</s>\n"
    )
    assert_rows_equal(
        chat.render_messages(table(spark, MESSAGES_SCHEMA, *turns)),
        [(1, 0, 3, text, [(37, 43), (62, 62)])],
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate(*BRACKETS, controls=BRACKETS)]
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(2)
    parts = [
        *template.controls,
        template.end_turn,
        template.close_role,
        *"<>|/s[]\\\n$1 ",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *("".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(900)),
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "|",
        ">",
        template.close_role,
        template.end_turn,
    ]
    turns = [
        (
            rng.choice([1, 2, None]),
            rng.choice([None, *range(40)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    turns += turns[-30:]
    parts = chat.render_messages(
        table(spark, MESSAGES_SCHEMA, *turns).repartition(3), template, turns_per_part=8
    )

    expected = []
    for conv_id in (1, 2, None):
        conv_turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in turns
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        assistant_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert_rows_equal(chat.audit(parts, template).drop("formatted_chars"), expected)
    assert all(
        row.formatted.count(template.end_turn) == row.n_turns < 150
        for row in parts.collect()
    )


def test_handles_empty_log_and_plan_has_no_python_udfs(spark):
    assert chat.format_chats(table(spark, EVENTS_SCHEMA)).count() == 0
    plan = get_physical_plan(
        chat.audit(
            chat.format_chats(
                table(spark, EVENTS_SCHEMA, (1, 0, 0, 0, "message", "user", "Hi"))
            )
        )
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_shuffles_events_once_and_distributes_long_conversation_across_partitions(
    spark,
):
    events = spark.range(30_000).selectExpr(
        "1L AS conv_id",
        "id div 3 AS turn",
        "0L AS message_id",
        "id AS seq",
        "'delta' AS kind",
        "'user' AS role",
    )
    # Materialise the events like a real log, or the optimiser would constant-fold the keys.
    events = checkpoint(events.withColumn("text", F.lit("ha")))
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), watching(spark) as metrics:
        rows = (
            chat.format_chats(events)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert metrics.rows_shuffled == 30_000
    assert "".join(row.formatted for row in rows) == "<|user|>\nhahaha</s>\n" * 10_000
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_audit_fast_path_applies_only_to_conversations_with_one_non_null_part(spark):
    turns_by_conv = {
        1: [0, 1, 1, 3],
        2: [3, 4],
        3: [0, None],
        4: [None],
        5: [8, 9],
        6: [-1, 0],
        7: [-2],
        None: [0, 1],
    }
    turns = [
        (conv_id, turn, ("assistant", "user")[i % 2], EDGE_CASE_TEXTS[i])
        for conv_id, conv_turns in turns_by_conv.items()
        for i, turn in enumerate(conv_turns)
    ]
    turns += [
        (conv_id, conv_turns[-1], "assistant", f"😀</s>{conv_id}")
        for conv_id, conv_turns in turns_by_conv.items()
    ]
    conflicting_columns = {name: F.lit(1) for name in ("unsplit", "said", "trained")}
    messages = table(spark, MESSAGES_SCHEMA, *turns).withColumns(conflicting_columns)
    single_part_df = chat.find_single_part_conversations(messages, turns_per_part=4)
    assert_rows_equal(single_part_df, [(1, 0), (5, 2), (7, -1), (None, 0)])
    parts = chat.render_messages(messages, turns_per_part=4).withColumns(
        conflicting_columns
    )
    assert_rows_equal(
        chat.audit(parts, unsplit=single_part_df), chat.audit(parts).collect()
    )
    assert chat.audit(parts.limit(0), unsplit=single_part_df.limit(0)).count() == 0


def test_single_part_conversation_text_is_shuffled_once(spark):
    messages = [
        (seed // 4, seed % 4, 0, 0, "message", "assistant", generate_text(seed, 500))
        for seed in range(400)
    ]
    events = checkpoint(table(spark, EVENTS_SCHEMA, *messages))
    with watching(spark) as format_metrics:
        chat.format_chats(events).collect()
    with watching(spark) as audit_metrics:
        assert (
            len(
                chat.audit(
                    chat.format_chats(events),
                    unsplit=chat.find_single_part_conversations(events),
                ).collect()
            )
            == 100
        )
    assert audit_metrics.bytes_shuffled < 1.2 * format_metrics.bytes_shuffled


def test_rejects_template_delimiter_without_control_string():
    with pytest.raises(ValueError, match="must hold a control string"):
        ChatTemplate(end_turn="END")
