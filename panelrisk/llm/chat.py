"""Chat formatting: fold a log of events into final messages, and render them with a loss mask.

An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The first three name its
message; ``message_id`` only has to tell apart messages of one turn. Null is a value like any other in them. ``seq``
orders a message's events. Only built-in functions are used, and formatting never holds a whole long conversation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.columns import collect_sorted, sanitize_text

MESSAGE_KEY = ("conv_id", "turn", "message_id")
# Each of these replaces what came before by its own text. Of two with the same ``seq``, the later one here wins.
REPLACING_KINDS = ("message", "regenerate", "edit", "delete")
DELTA = "delta"
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``open_role``, its role, ``close_role``, its text and ``end_turn``.

    In roles and texts, a backslash goes after the first character of each of ``controls``, and is itself doubled.
    So only the template can write a control string.
    """

    open_role: str = "<|"
    close_role: str = "|>\n"
    end_turn: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has two characters or more, and no backslash"
            )
        for marker in (self.close_role, self.end_turn):
            overlaps_itself = any(
                marker.endswith(marker[:size]) for size in range(1, len(marker))
            )
            if overlaps_itself or not any(
                control in marker for control in self.controls
            ):
                raise ValueError(
                    f"The marker {marker!r} must hold a control string and may not end as it begins"
                )

    def escape(self, text: Column) -> Column:
        starts = "|".join(re.escape(control) for control in ("\\", *self.controls))
        return F.regexp_replace(text, f"(?s)(?={starts})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a rendered text."""

        def turn(rendered: Column) -> Column:
            fields = F.split(
                F.substr(rendered, F.lit(len(self.open_role) + 1)),
                re.escape(self.close_role),
                2,
            )
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end_turn)), ""), turn
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """What lies under each span of the loss mask, unescaped."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
            ),
        )


def reconstruct_messages(events: DataFrame) -> DataFrame:
    """The final ``role`` and ``text`` of each message: its last replacing event, and the deltas that follow it.

    Events may come in any order, and one that is delivered twice counts once. A null ``seq`` is the earliest. At equal
    ``seq``, deltas come last, and ties go by text. The role is the last one given; a null role or text is empty.
    A message that ends deleted is left out, and events of other kinds are ignored.
    """
    return _reconstruct_partitioned_messages(events, TURNS_PER_PART).drop("part")


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Per ``conv_id`` and ``part``: ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    A part holds ``turns_per_part`` turn numbers, and a conversation is its parts end to end; most have just one.
    Messages go by turn, role and text, and repeated ones all appear. Those without a turn are in the part null, which
    comes last. A span covers the escaped text of a trained role, in code points of its part, the end exclusive.
    """
    said = [sanitize_text(name).alias(name) for name in ("role", "text")]
    return _render_parts(
        messages.select("conv_id", _part_index(turns_per_part), "turn", *said), template
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``render`` the messages that ``fold_events`` finds, with one shuffle for both.

    An empty log gives no rows; other columns are ignored.
    """
    return _render_parts(
        _reconstruct_partitioned_messages(events, turns_per_part), template
    )


def find_single_part_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """The ``conv_id`` and ``part`` of each conversation whose events or messages all lie in one numbered part.

    Only ``conv_id`` and ``turn`` are read, and they are combined before the shuffle.
    """
    is_unsplit = (F.min("part") == F.max("part")) & (F.count("part") == F.count("*"))
    ranges = events.select("conv_id", _part_index(turns_per_part)).groupBy("conv_id")
    return (
        ranges.agg(F.min("part").alias("part"), is_unsplit.alias("unsplit"))
        .filter("unsplit")
        .drop("unsplit")
    )


def audit(
    parts: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    unsplit: DataFrame | None = None,
) -> DataFrame:
    """Per conversation, sizes and SHA-256 digests of the turns and the trained text, as read back from ``parts``.

    The turns are digested as role, line feed, text, line feed. Unlike the formatting, such a digest of a whole
    conversation needs all its text in one row. Given the ``unsplit_conversations`` of the same log and part size,
    these are digested where they lie, and only the others' text is shuffled. The result is the same.
    """
    parts, is_whole = parts.select("conv_id", "part", "formatted", "loss_spans"), F.lit(
        False
    )
    if unsplit is not None:
        # These keys are the ones that the parts are partitioned by. A null-safe join would move them again.
        parts = parts.join(
            unsplit.withColumn("unsplit", F.lit(True)).hint("shuffle_hash"),
            ["conv_id", "part"],
            "left",
        )
        is_whole = F.col("unsplit").isNotNull()

    def digest_or_text(name: str) -> dict[str, Column]:
        return {
            f"{name}_digest": F.when(is_whole, F.unhex(F.sha2(name, 256))),
            name: F.when(~is_whole, F.col(name)),
        }

    def whole_digest(name: str) -> Column:
        end_to_end = F.array_join(
            collect_sorted(F.col("part").isNull(), "part", value=name), ""
        )
        return F.coalesce(
            F.lower(F.hex(F.max(f"{name}_digest"))), F.sha2(end_to_end, 256)
        )

    sent = _extract_rendered_text(parts, template).withColumns(
        digest_or_text("said") | digest_or_text("trained")
    )
    return sent.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        whole_digest("said").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        whole_digest("trained").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )


def _extract_rendered_text(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """``parts`` with all that is ``said`` in their ``n_turns``, and the ``trained`` text of ``loss_chars``."""
    turns = template.parse(F.col("formatted"))
    said = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    trained = F.array_join(
        template.trained_texts(F.col("formatted"), F.col("loss_spans")), ""
    )
    return parts.withColumns({"said": said, "trained": trained}).withColumns(
        {
            "n_turns": F.size("said"),
            "said": F.array_join("said", ""),
            "loss_chars": F.length("trained"),
        }
    )


def _part_index(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part).alias("part")


def _reconstruct_partitioned_messages(
    events: DataFrame, turns_per_part: int
) -> DataFrame:
    """The final messages, partitioned by ``conv_id`` and ``part``. Every later key holds both, so nothing moves."""
    kinds = [*REPLACING_KINDS, DELTA]
    step = F.struct(
        F.col("seq").cast("long").alias("seq"),
        F.array_position(F.lit(kinds), F.col("kind")).alias("rank"),
        sanitize_text().alias("text"),
    )
    log = (
        events.filter(F.col("kind").isin(kinds))
        .select(
            *MESSAGE_KEY,
            _part_index(turns_per_part),
            step.alias("step"),
            F.col("role").cast("string"),
        )
        .repartition("conv_id", "part")
    )

    def is_kind(of: str, kind: str) -> Column:
        return F.col(of)["rank"].eqNullSafe(kinds.index(kind) + 1)

    message = [*MESSAGE_KEY, "part"]
    head = F.max(F.when(~is_kind("step", DELTA), F.col("step"))).over(
        Window.partitionBy(*message)
    )
    # Replaced deltas are passed over, so what a group gathers is the final message and no more.
    follows_head = F.coalesce(F.col("step") > F.col("head"), F.lit(True))
    streamed = F.array_join(
        F.sort_array(F.collect_set(F.when(follows_head, F.col("step"))))["text"], ""
    )
    begun = F.max(F.when(F.col("step") == F.col("head"), F.col("step.text")))
    last_role = F.max(F.when(F.col("role").isNotNull(), F.struct("step.seq", "role")))[
        "role"
    ]
    return (
        log.withColumn("head", head)
        .filter(~is_kind("head", "delete"))
        .groupBy(*message)
        .agg(last_role.alias("role"), F.concat_ws("", begun, streamed).alias("text"))
        .withColumn("role", sanitize_text("role"))
    )


def _render_parts(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(
        F.lit(template.open_role),
        template.escape(F.col("role")),
        F.lit(template.close_role),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rendered = F.concat("header", "body", F.lit(template.end_turn))
    placed = turns.withColumns(
        {"header": header, "body": template.escape(F.col("text"))}
    ).withColumn("end", F.sum(F.length(rendered)).over(so_far) - len(template.end_turn))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return placed.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.array_join(collect_sorted("end", value=rendered), "").alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*template.trained_roles), span))
        ).alias("loss_spans"),
    )
