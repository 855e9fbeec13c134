import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelrisk.llm.token_counts import count_tokens
from panelrisk.llm.tokenizer_files import TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def test_counts_match_reference_tokenizer(spark, piece_library):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(1, 40)] * 50, generate_text(2, 100_000)]
    expected = [
        (len((text or "").encode()), len(piece_library.encode(text or "")))
        for text in texts
    ]
    assert collect_by_doc_id(
        count_tokens(documents(spark, texts)), "n_bytes", "n_tokens"
    ) == dict(enumerate(expected))


def test_encodes_only_distinct_cache_misses(spark, tmp_path):
    cache_dir = str(tmp_path / "cache")
    for texts, expected_cache_size in (
        (["a b", "c", "a b", None, ""] * 20, 3),
        (["c", "new", "new"], 4),
        (["a b"], 4),
    ):
        assert count_tokens(
            documents(spark, texts), cache_dir=cache_dir
        ).dropna().count() == len(texts)
        assert spark.read.parquet(cache_dir).count() == expected_cache_size


def test_uses_cached_counts_despite_duplicate_cache_entries(spark, tmp_path):
    docs = documents(spark, ["a b"])
    original_cache = str(tmp_path / "first")
    modified_cache = str(tmp_path / "second")
    count_tokens(docs, cache_dir=original_cache)
    modified_entries = spark.read.parquet(original_cache).withColumn(
        "n_tokens", F.lit(77).cast("long")
    )
    modified_entries.union(modified_entries).write.parquet(modified_cache)
    assert collect_by_doc_id(
        count_tokens(docs, cache_dir=modified_cache), "n_tokens"
    ) == {0: 77}


def test_shared_cache_isolates_entries_by_tokenizer(spark, tmp_path, tokenizer_dir):
    for filename in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizer_dir, filename)
        tokenizer = Tokenizer.from_file(path)
        expected = {
            doc_id: len(tokenizer.encode(text or "", add_special_tokens=False))
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        }
        assert (
            collect_by_doc_id(
                count_tokens(
                    documents(spark, EDGE_CASE_TEXTS), path, tmp_path / "cache"
                ),
                "n_tokens",
            )
            == expected
        )


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="ends with"):
        TokenizerFile.read("vocabulary.txt")
