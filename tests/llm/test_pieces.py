import random

import pytest

from panelrisk.llm import pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.rows import table


def generate_whitespace_edge_cases(count):
    rng = random.Random(7)
    fragments = [
        " ",
        " ",
        "   ",
        " " * 17,
        "▁",
        "\n",
        "\r\n",
        "\t",
        "a",
        "the",
        "Ünï",
        ");",
        "漢",
        "😀",
        "12",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(1, 25))) for _ in range(count)
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 2_000, "chunks_per_shard": 20_000}]
)
def test_token_ids_and_decoded_texts_match_reference_tokenizer(
    spark, piece_library, sizes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_whitespace_edge_cases(600),
        generate_text(1, 100_000),
        "x" * 50_000,
    ]
    result = collect_by_doc_id(
        pieces.encode(documents(spark, texts), add_eos=True, round_trip=True, **sizes),
        "ids",
        "text",
    )
    expected = [piece_library.encode(text or "", add_eos=True) for text in texts]
    assert result == {
        doc_id: (ids, piece_library.decode(ids)) for doc_id, ids in enumerate(expected)
    }


def test_round_trip_preserves_texts_without_literal_space_marker(spark):
    texts = [text for text in generate_whitespace_edge_cases(200) if "▁" not in text]
    encoded = pieces.encode(documents(spark, texts), add_bos=True)
    assert collect_by_doc_id(pieces.decode(encoded), "text") == dict(enumerate(texts))


def test_null_and_empty_texts_encode_to_special_tokens_only(spark):
    encoded = pieces.encode(documents(spark, [None, ""]), add_bos=True, add_eos=True)
    assert collect_by_doc_id(encoded, "ids") == {0: [1, 2], 1: [1, 2]}


def test_null_and_empty_ids_decode_to_empty_string(spark):
    encoded = table(spark, "doc_id long, ids array<int>", (0, None), (1, []))
    assert collect_by_doc_id(pieces.decode(encoded), "text") == {0: "", 1: ""}


def test_encode_shuffles_only_chunks_and_token_ids(spark):
    assert (
        get_physical_plan(pieces.encode(documents(spark, ["a b"]))).count("Exchange")
        == 2
    )


def test_rejects_pieces_that_span_words():
    pieces.require_pieces_within_chunks(["▁▁", "▁new", "york"])
    with pytest.raises(ValueError, match="spans words"):
        pieces.require_pieces_within_chunks(["▁new▁york"])
