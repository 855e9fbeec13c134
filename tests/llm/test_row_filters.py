import pytest
from pyspark.sql import functions as F

from panelrisk.llm import row_filters
from panelrisk.llm.columns import row_key
from panelrisk.sources.storage import checkpoint
from tests.activity import watching
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, with_conflicting_columns

LEFT_ROWS = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)]
RIGHT_ROWS = [(1, "b"), (1, "b"), (None, "a"), (4, None)]


def select_row_keys(docs):
    return docs.select(row_key().alias("key"))


@pytest.mark.parametrize(
    ("bound", "join"), [(3, "BroadcastHashJoin"), (2, "ShuffledHashJoin")]
)
def test_drops_rows_by_key_with_broadcast_and_shuffle_joins(
    spark, monkeypatch, bound, join
):
    monkeypatch.setattr(row_filters, "MAX_BROADCAST_KEYS", bound)
    docs = checkpoint(
        with_conflicting_columns(documents(spark, LEFT_ROWS + RIGHT_ROWS))
    )
    expected = with_conflicting_columns(documents(spark, LEFT_ROWS)).collect()
    filtered = row_filters.drop_rows_by_key(
        docs, select_row_keys(documents(spark, RIGHT_ROWS))
    )
    with watching(spark) as activity:
        assert_rows_equal(filtered, expected)
    assert filtered.columns == docs.columns and join in "".join(activity.plans)
    assert (activity.rows_shuffled == 0) == (join == "BroadcastHashJoin")


def test_empty_key_set_drops_no_rows(spark):
    docs = documents(spark, LEFT_ROWS)
    assert_rows_equal(
        row_filters.drop_rows_by_key(docs, select_row_keys(docs.limit(0))), LEFT_ROWS
    )


def test_deduplication_is_independent_of_row_order(spark):
    docs = documents(spark, LEFT_ROWS + RIGHT_ROWS).withColumn(
        "source", F.explode(F.lit(["x", "y", "z"]))
    )
    keys = select_row_keys(documents(spark, RIGHT_ROWS))
    deduplicated = row_filters.select_one_row_per_key(docs, keys)
    assert_rows_equal(deduplicated.drop("source"), RIGHT_ROWS[1:])
    assert_rows_equal(
        row_filters.select_one_row_per_key(
            docs.orderBy(F.desc("source")).repartition(5), keys
        ),
        deduplicated.collect(),
    )
