"""Jobs that score resident-weeks with a saved model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.calendar import Period
from panelrisk.ml.two_stage import TwoStageModel
from panelrisk.names import RESIDENT_WEEK_KEYS
from panelrisk.operators import stays, vitals
from panelrisk.operators.ordering import rank_within_groups
from panelrisk.operators.selection import drop_incomplete
from panelrisk.session import cached
from panelrisk.sources import storage
from panelrisk.sources.schemas import RESIDENTS, VITALS, with_week_as_date
from panelrisk.sources.tables import read_parquet, write_table


def score_table(
    spark: SparkSession, model_dir: str, source: str, output: str
) -> DataFrame:
    """Score every row of a table and write the predictions along with any key columns present in the input."""
    model = TwoStageModel.load(spark, model_dir)
    df = with_week_as_date(read_parquet(spark, source))
    key_cols = [name for name in RESIDENT_WEEK_KEYS if name in df.columns]
    predictions = model.score(df).select(
        *key_cols, "p_claim_pred", "y_claim_pred", "y_type_pred", "threshold_used"
    )
    return write_table(predictions, output)


def score_week(
    spark: SparkSession,
    model_dir: str,
    data_dir: str,
    week: date,
    output: str,
    vital_types: Sequence[str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Score all residents with a stay in the week containing ``week`` and assign a ``risk_rank`` per facility.

    Features are computed from the raw tables and written without imputation. ``output`` is partitioned by week,
    and each run overwrites only its own partition.
    """
    model = TwoStageModel.load(spark, model_dir)
    period = Period.week_of(week)
    resident_stays = drop_incomplete(
        stays.resolve_stays(RESIDENTS.read(spark, data_dir, time_formats)),
        "resident_id",
    )
    readings = VITALS.read(spark, data_dir, time_formats).filter(
        period.covers("measured_at")
    )
    features = vitals.weekly_wide(readings, vital_types)
    scored_df = (
        model.score(
            stays.build_week_spine(resident_stays, period).join(
                features, RESIDENT_WEEK_KEYS, "left"
            )
        )
        .drop("week_start", "p_type", "p_type_max", "likeliest_type")
        .withColumn("descending", -F.col("p_claim_pred"))
    )
    with cached(scored_df):
        ranked_df = rank_within_groups(
            scored_df, ["facility_id"], ["descending", "resident_id"], "risk_rank"
        )
        output_df = write_table(
            ranked_df.drop("descending"),
            storage.join(output, f"week_start={period.first_monday}"),
        )
    return output_df.withColumn("week_start", F.lit(period.first_monday))
