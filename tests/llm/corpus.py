"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.rows import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_FUNCTION_WORDS = ["the", "of", "and", "to", "in"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One",
    "  two   words ",
    "ÉCOLE école İstanbul ǅ ß no break \x85 \x1c",
    "😀 👩‍👩‍👧 漢字かな交じり文 \x00 � ▁marker▁ ▁",
    "</s> <s> <unk> <|endoftext|> \\ [INST]",
    "12345 67.8 !!! ???",
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key row block content line number leaf words spans ids size count kept text_key dropped".split()


def words(text):
    return WORD.findall(text or "")


def tokenize_lowercase(text):
    return words((text or "").translate(_TO_LOWER))


def generate_text(seed, n_words, per_line=12):
    """Generate random text in which every fourth word is a function word. Different seeds share no phrases."""
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 3
            else "".join(rng.choices(string.ascii_lowercase, k=6))
        )
        for i in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


def replaced(text, replacements):
    """Replace the words at the given positions and return the text as a single line."""
    return " ".join(replacements.get(i, word) for i, word in enumerate(words(text)))


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, "doc_id long, text string", *rows).repartition(num_partitions)


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: F.lit(f"extra {name}") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def collect_by_doc_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    by_id = {
        row.doc_id: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in rows
    }
    assert len(by_id) == len(rows)
    return by_id


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
