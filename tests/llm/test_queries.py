import hashlib
import re

import pytest
from pyspark.sql import functions as F

from panelrisk.llm import __main__ as command_line
from panelrisk.llm import queries, queries_sql
from panelrisk.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import collect_by_doc_id, tokenize_lowercase


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return collect_by_doc_id(read_table(spark, data_dir, "documents"), "text")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_clusters_match_reference_sql(spark, data_dir):
    clusters = queries.near_duplicate_clusters(spark, data_dir)
    assert_matches_sql(clusters, queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL, data_dir)


def test_quality_matches_reference_sql_and_labels(spark, data_dir):
    quality_df = queries.document_quality(spark, data_dir)
    assert_matches_sql(quality_df, queries_sql.DOCUMENT_QUALITY_SQL, data_dir)
    labelled = quality_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.05


def test_likelihoods_match_reference_sql_and_beat_unigram_baseline(spark, data_dir):
    scores = queries.document_likelihoods(spark, data_dir)
    assert_matches_sql(
        scores.drop("score"), queries_sql.UNIGRAM_LIKELIHOODS_SQL, data_dir
    )
    held_out = scores.filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_detects_language_of_held_out_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    held_out = predictions.filter("held_out").collect()
    assert (
        sum(row.lang_pred == row.lang for row in held_out) > 0.97 * len(held_out) > 100
    )


def test_tokens_match_reference_tokenizer(spark, data_dir, texts, piece_library):
    counts = collect_by_doc_id(
        queries.document_token_counts(spark, data_dir),
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    digests = collect_by_doc_id(
        queries.piece_round_trip(spark, data_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    for doc_id, text in texts.items():
        ids = piece_library.encode(text, add_eos=True)
        assert counts[doc_id] == (len(text.encode()), len(ids) - 1, len(ids) - 1 > 4096)
        assert digests[doc_id] == (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(piece_library.decode(ids)),
        )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir, texts):
    benchmark_items = [
        " ".join(tokenize_lowercase(row.text))
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    normalised_texts = {
        doc_id: " ".join(tokenize_lowercase(text)) for doc_id, text in texts.items()
    }
    expected_ids = {
        doc_id
        for doc_id, text in normalised_texts.items()
        if any(item in text for item in benchmark_items)
    }
    flagged_ids = set(
        collect_by_doc_id(
            queries.benchmark_overlaps(spark, data_dir).filter("contaminated"),
            "n_overlap_words",
        )
    )
    assert expected_ids and expected_ids == flagged_ids


def test_deduplication_leaves_no_high_frequency_lines(spark, data_dir):
    cleaned = queries.deduplicated_lines(spark, data_dir)
    lines = (
        cleaned.select("text", F.explode(F.split("text", "\n")).alias("line"))
        .filter("line != ''")
        .distinct()
    )
    assert lines.groupBy("line").count().agg(F.max("count")).first()[0] < 5
    assert (
        0.2
        < cleaned.agg(F.avg((F.col("n_dropped_lines") == 0).cast("int"))).first()[0]
        < 1
    )


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    command_line.run(
        spark,
        command_line.parse(
            ["document-quality", "--data", tiny_dir, "--output", f"{tmp_path}/out"]
        ),
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        queries_sql.DOCUMENT_QUALITY_SQL,
        tiny_dir,
    )
