"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.columns import (
    WHITESPACE,
    WORD_CHARACTER,
    index_range,
    bind_once,
    sanitize_text,
    split_words,
)

SYMBOL = "[#*$%&|<>]"
BULLET_LINE = f"^{WHITESPACE}*[-*•‣◦▪]"
ELLIPSIS_LINE = rf"(\.\.\.|…){WHITESPACE}*\z"
REPEAT_WINDOW = 5

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from have he in is it not of on or that the this to was we with you
    als auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec ce dans de du en est et il la le les ne par pas pour que qui sur un une
    al como con del el es las lo los no para por se su una y
    """.split())

# Each signal is one count of the text divided by another, or a count by itself.
SIGNALS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A signal must lie from ``low`` to ``high``. Texts under ``from_words`` words are too short to judge by it."""

    name: str
    signal: str
    low: float = 0
    high: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.signal not in SIGNALS:
            raise ValueError(
                f"Rule {self.name} has the signal {self.signal}; choose from {sorted(SIGNALS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """A value on a bound passes, and so does a ratio of nothing."""
        above, below = SIGNALS[self.signal]
        value = F.try_divide(counts[above], counts[below]) if below else counts[above]
        return (counts["n_words"] >= self.from_words) & F.coalesce(
            ~value.between(self.low, self.high), F.lit(False)
        )


BASIC_RULES = (
    Rule("too_short", "words", low=10),
    Rule("repetitive", "repeat_word_ratio", high=0.2),
)
RULES = (
    *BASIC_RULES,
    Rule("odd_word_length", "word_length", low=2.5, high=12),
    Rule("many_symbols", "symbol_ratio", high=0.1),
    Rule("few_stop_words", "stop_word_ratio", low=0.05, from_words=50),
    Rule("repeated_lines", "duplicate_line_ratio", high=0.5),
    Rule("mostly_bullets", "bullet_line_ratio", high=0.9, from_words=50),
    Rule("cut_off_lines", "ellipsis_line_ratio", high=0.5, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Per row: ``doc_id``, the counts behind ``SIGNALS``, the ``broken_rules`` in table order, and ``kept``.

    All counts of a null or empty text are 0, so the default rules find it too short. Nothing is shuffled.
    """
    return docs.select("doc_id", F.inline(F.array(_quality_struct(rules, stop_words))))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that break no rule, unchanged and with all their columns. Repeated rows stay or go together."""
    return docs.filter(_quality_struct(rules, stop_words)["kept"])


def _quality_struct(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def judged(counts: Column) -> Column:
        names = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        broken = F.array_compact(names)
        return counts.withField("broken_rules", broken).withField(
            "kept", F.size(broken) == 0
        )

    def counted(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
        parts = F.struct(split_words(text).alias("words"), lines.alias("lines"))
        return bind_once(
            parts,
            lambda split: _signal_counts(
                text, split["words"], split["lines"], stop_words
            ),
        )

    return bind_once(bind_once(sanitize_text(), counted), judged)


def _signal_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    # Listing the usual spellings spares lower-casing every word of the corpus.
    spellings = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(BULLET_LINE))),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more. Windows are compared by a 64-bit hash."""

    def window_hash(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + step) for step in range(REPEAT_WINDOW))
        )

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(
            F.transform(
                hashes,
                lambda value, at: F.struct(value.alias("hash"), at.alias("start")),
            )
        )
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_differ, 0).otherwise(
            bind_once(bind_once(by_hash, _repeated_window_starts), _count_covered_words)
        )

    return bind_once(
        F.transform(index_range(F.size(words) - REPEAT_WINDOW + 1), window_hash),
        covered,
    )


def _repeated_window_starts(by_hash: Column) -> Column:
    def has_twin(window: Column, at: Column) -> Column:
        return (F.get(by_hash, at - 1)["hash"] == window["hash"]) | (
            F.get(by_hash, at + 1)["hash"] == window["hash"]
        )

    return F.sort_array(F.filter(by_hash, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    """The size of the union of windows: each adds the words up to the next one's start."""
    added = F.transform(
        starts,
        lambda start, at: F.least(F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(added, F.lit(0), lambda total, count: total + count)
