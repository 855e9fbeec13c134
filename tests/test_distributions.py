"""Check exact and approximate distribution statistics against NumPy."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.operators import distributions, profiling
from panelrisk.plans import preparation, profiles, screening
from panelrisk.plans.shared_sql import FEATURES
from tests.comparison import assert_rows_equal, connect_duckdb
from tests.rows import table


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def fetch_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_near_quantile(estimate, values, probability):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize("buckets", [4, distributions.NARROWING_BUCKETS])
def test_exact_quantiles(spark, monkeypatch, buckets):
    monkeypatch.setattr(distributions, "NARROWING_BUCKETS", buckets)
    rng = random.Random(buckets)
    series = {
        "smooth": [rng.gauss(0, 1) for _ in range(200)],
        "tied": [rng.choice([1.0, 1.0, 2.0, 10.0]) for _ in range(200)],
        "extreme": [-1e308, 1e308, 0.0, 5e-324] + [1 + n * 2**-52 for n in range(196)],
        "single": [7.0] + [None] * 199,
        "empty": [None] * 200,
    }
    df = table(
        spark, ", ".join(f"{name} double" for name in series), *zip(*series.values())
    ).repartition(3)
    probabilities = [Fraction(0), Fraction(3, 10), Fraction(1, 2), Fraction(1)]
    actual = distributions.exact_quantiles(
        df, {name: F.col(name) for name in series}, probabilities
    )
    assert list(actual) == ["smooth", "tied", "extreme", "single"]
    for name, quantiles in actual.items():
        expected = np.quantile(
            [x for x in series[name] if x is not None],
            [float(p) for p in probabilities],
        )
        assert quantiles == pytest.approx(list(expected), rel=1e-15, abs=1e-15)


def test_histogram_of_constant_series_has_unit_range(spark):
    actual = distributions.compute_histograms(
        table(spark, "x double", (3.0,), (3.0,), (None,)), {"x": F.col("x")}, 2
    )
    assert_rows_equal(actual, [("x", 0, 2.5, 3.0, 0), ("x", 1, 3.0, 3.5, 2)])


def test_approx_vital_quantiles(spark, tables):
    readings_sql = "SELECT vital_type, list(value) FROM vitals WHERE isfinite(value) AND vital_type IS NOT NULL GROUP BY 1"
    values = dict(fetch_rows(tables, readings_sql))
    actual = profiles.approx_vital_quantiles(spark, tables).collect()
    assert {row.vital_type for row in actual} == set(values)
    for vital_type, count, *stats in actual:
        assert (count, stats[0], stats[-1]) == (
            len(values[vital_type]),
            min(values[vital_type]),
            max(values[vital_type]),
        )
        assert stats == sorted(stats)
        for estimate, probability in zip(stats[1:], (0.01, 0.5, 0.9, 0.99)):
            assert_near_quantile(estimate, values[vital_type], probability)


def test_approx_train_medians(spark, tables):
    weeks = fetch_rows(
        tables, "SELECT DISTINCT week_start FROM weekly_history ORDER BY 1"
    )
    [val_start] = weeks[int(0.7 * len(weeks))]
    train = fetch_rows(
        tables,
        f"SELECT {', '.join(FEATURES)} FROM weekly_history WHERE week_start < '{val_start}'",
    )
    columns = dict(zip(FEATURES, np.array(train, dtype=float).T))
    actual = preparation.approx_train_medians(spark, tables).collect()
    assert [row.feature for row in actual] == FEATURES
    for feature, present_count, missing_count, estimate in actual:
        values = columns[feature][np.isfinite(columns[feature])]
        assert (present_count, missing_count) == (len(values), len(train) - len(values))
        if present_count:
            assert_near_quantile(estimate, values, 0.5)
        else:
            assert estimate is None


def test_approx_deciles_have_exact_counts(spark, tables):
    actual = screening.approx_decile_lift(spark, tables).orderBy("decile").collect()
    for feature in FEATURES:
        rows = fetch_rows(
            tables,
            f"SELECT {feature}, target_claim_next_week FROM weekly_history WHERE isfinite({feature})",
        )
        deciles = [row for row in actual if row.feature == feature]
        assert len(deciles) == (10 if len({x for x, _ in rows}) > 10 else 0)
        for lower_edge, decile in zip(
            [-np.inf, *[row.upper_edge for row in deciles]], deciles
        ):
            assert_near_quantile(
                decile.upper_edge, [x for x, _ in rows], decile.decile / 10
            )
            bin_targets = [
                claim for x, claim in rows if lower_edge < x <= decile.upper_edge
            ]
            assert (decile.row_count, decile.positive_rows) == (
                len(bin_targets),
                sum(bin_targets),
            )
            assert decile.claim_rate == (
                sum(bin_targets) / len(bin_targets) if bin_targets else None
            )
        assert not deciles or sum(row.row_count for row in deciles) == len(rows)


def test_approx_coverage_is_exact_at_low_cardinality(spark, tables):
    time_columns = {
        "vitals": "measured_at",
        "adl_responses": "assessment_date",
        "incidents": "occurred_at",
    }
    exact_sql = " UNION ALL ".join(
        f"SELECT '{name}', date_trunc('month', {column})::DATE, count(*), count(DISTINCT resident_id) FROM {name} "
        f"WHERE {column} IS NOT NULL AND resident_id IS NOT NULL GROUP BY 2"
        for name, column in time_columns.items()
    )
    assert_rows_equal(
        profiles.approx_resident_coverage(spark, tables), fetch_rows(tables, exact_sql)
    )


def test_approx_coverage_at_high_cardinality_ignores_duplicates_and_partitioning(spark):
    num_residents = 150_000

    def estimate(num_rows, num_partitions):
        events = spark.range(num_rows, numPartitions=num_partitions).select(
            (F.col("id") % num_residents).cast("string").alias("resident_id"),
            F.lit("2024-01-01").cast("date").alias("day"),
        )
        return (
            profiling.estimate_monthly_residents(events, "day")
            .first()
            .residents_estimate
        )

    assert (
        estimate(num_residents, 1)
        == estimate(3 * num_residents, 7)
        == pytest.approx(num_residents, rel=0.03)
    )
