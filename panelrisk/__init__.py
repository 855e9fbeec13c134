"""Weekly claim risk modelling for care-facility residents, on Apache Spark.

The main jobs are exported here. See ``panelrisk.plans`` for named queries and ``panelrisk.operators`` for transforms.
"""

from panelrisk.functions.calendar import Period
from panelrisk.jobs.end_to_end import raw_to_savings
from panelrisk.jobs.features import build_dataset
from panelrisk.jobs.scoring import score_table, score_week
from panelrisk.jobs.training import compare_models, train_model
from panelrisk.jobs.validation import validate_costs
from panelrisk.ml.classifiers import Family
from panelrisk.ml.two_stage import TwoStageModel
from panelrisk.operators.pricing import CostModel
from panelrisk.session import build_session

__all__ = [
    "CostModel",
    "Family",
    "Period",
    "TwoStageModel",
    "build_dataset",
    "build_session",
    "compare_models",
    "raw_to_savings",
    "score_table",
    "score_week",
    "train_model",
    "validate_costs",
]
