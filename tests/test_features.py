import json
import math
from dataclasses import asdict
from datetime import timedelta

import pytest

from panelrisk.ml.features import FeatureLayout, feature_columns
from panelrisk.ml.splits import TimeSplit
from panelrisk.plans.panel import assemble_panel
from panelrisk.plans.shared_sql import FEATURES
from tests.rows import on, table

INPUT_SCHEMA = (
    "resident_id string, `BP - Sys._mean` double, empty double, facility_id string"
)


def weeks(spark, count):
    return table(
        spark,
        "week_start date",
        *[(on("01-01") + timedelta(weeks=n),) for n in range(count)]
    )


@pytest.fixture
def train(spark):
    values = [1, 2, 3, 10, math.nan, math.inf]
    return table(
        spark,
        INPUT_SCHEMA,
        *[
            ("r", x, None, facility)
            for x, facility in zip(values, ["B", "B", "A", "A", "", None])
        ]
    )


def collect_feature_vectors(layout, df):
    return {
        row.resident_id: list(row.features) for row in layout.vectorize(df).collect()
    }


@pytest.mark.parametrize(
    ("count", "sizes"), [(10, (7, 1, 2)), (65, (45, 10, 10)), (90, (62, 14, 14))]
)
def test_weeks_are_split_chronologically(spark, count, sizes):
    df = weeks(spark, count)
    splits = [
        row.split for row in TimeSplit.fit(df).tag(df).orderBy("week_start").collect()
    ]
    assert splits == [
        name for name, size in zip(("train", "val", "test"), sizes) for _ in range(size)
    ]


def test_time_split_requires_at_least_ten_weeks(spark):
    with pytest.raises(ValueError, match="at least 10"):
        TimeSplit.fit(weeks(spark, 9))


def test_features_exclude_current_week_outcomes(spark, tiny_dir):
    assert feature_columns(assemble_panel(spark, tiny_dir)) == (
        FEATURES,
        ["facility_id"],
    )


def test_layout_is_fixed_at_fit_time_and_round_trips_through_json(spark, train):
    layout = FeatureLayout(**json.loads(json.dumps(asdict(FeatureLayout.fit(train)))))
    assert layout.names == [
        "BP - Sys._mean",
        "facility_id=",
        "facility_id=A",
        "facility_id=B",
    ]
    assert layout.dropped == ["empty"]
    scoring_df = table(
        spark,
        INPUT_SCHEMA,
        ("missing", None, 5, None),
        ("unseen", 7, 5, "C"),
        ("blank", math.nan, 5, ""),
    )
    assert collect_feature_vectors(layout, scoring_df) == {
        "missing": [2.5, 0, 1, 0],
        "unseen": [7, 0, 0, 0],
        "blank": [2.5, 1, 0, 0],
    }
    assert collect_feature_vectors(layout, scoring_df.select("resident_id"))[
        "unseen"
    ] == [2.5, 0, 1, 0]


def test_missing_categories_can_be_encoded_as_separate_level(spark, train):
    layout = FeatureLayout.fit(train, mark_missing=True)
    assert layout.levels == {"facility_id": ["A", "B", "__MISSING__"]}
    scoring_df = table(
        spark,
        INPUT_SCHEMA,
        ("null", 1, 1, None),
        ("spelt out", 1, 1, "None"),
        ("other case", 1, 1, "none"),
    )
    assert collect_feature_vectors(layout, scoring_df) == {
        "null": [1, 0, 0, 1],
        "spelt out": [1, 0, 0, 1],
        "other case": [1, 0, 0, 0],
    }
