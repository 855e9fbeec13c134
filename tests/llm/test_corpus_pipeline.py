import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelrisk.sources.tables import read_table, table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import table

FOOTER = "\nSubscribe to the newsletter"
BENCHMARK_ITEM = generate_text("item", 20)


def write_tables(spark, data_dir, texts):
    docs = documents(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    with_conflicting_columns(docs).write.parquet(table_path(data_dir, "documents"))
    table(spark, "item_id long, text string", (0, BENCHMARK_ITEM)).write.parquet(
        table_path(data_dir, "benchmark")
    )


def test_each_stage_filters_expected_rows_and_is_skipped_on_rerun(
    spark, tmp_path, piece_library, monkeypatch
):
    clean = [generate_text(seed, 100) for seed in range(6)]
    duplicates = [clean[1] + FOOTER, clean[2] + " more"]
    contaminated = f"{generate_text(9, 80)} {BENCHMARK_ITEM}"
    write_tables(
        spark,
        tmp_path,
        [
            *(text + FOOTER for text in clean),
            *duplicates,
            contaminated,
            *EDGE_CASE_TEXTS[:8],
        ],
    )
    output_dir = str(tmp_path / "output")
    encoded = collect_by_doc_id(corpus_pipeline.run(spark, tmp_path, output_dir), "ids")

    expected = [clean[0] + FOOTER, *clean[1:]]
    assert encoded == {
        doc_id: piece_library.encode(text, add_eos=True)
        for doc_id, text in enumerate(expected)
    }
    for (name, _), expected_count in zip(corpus_pipeline.STAGES, (9, 9, 7, 6)):
        stage_df = read_table(spark, output_dir, name)
        assert stage_df.dtypes == read_table(spark, tmp_path, "documents").dtypes
        assert (
            stage_df.count()
            == stage_df.filter("n_chars = length(text)").count()
            == expected_count
        )

    def fail_if_called(*args):
        pytest.fail("A finished stage ran again")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, fail_if_called) for name, _ in corpus_pipeline.STAGES],
    )
    assert (
        collect_by_doc_id(corpus_pipeline.run(spark, tmp_path, output_dir), "ids")
        == encoded
    )


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    write_tables(spark, tmp_path, [None, "too short"])
    assert corpus_pipeline.run(spark, tmp_path).count() == 0
