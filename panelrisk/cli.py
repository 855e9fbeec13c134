"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from panelrisk.functions.calendar import Period
from panelrisk.jobs import (
    audit,
    backtest,
    end_to_end,
    exports,
    features,
    profiles,
    scoring,
    training,
    validation,
)
from panelrisk.jobs.refresh import IncrementalDataset
from panelrisk.jobs.register import IncidentRegister
from panelrisk.ml import runs
from panelrisk.ml.classifiers import DEFAULT_SEED, Family
from panelrisk.operators.panel import MODELLING_PERIOD
from panelrisk.operators.pricing import STANDARD_COSTS, CostModel
from panelrisk.session import build_session
from panelrisk.sources.ledger import list_superseded_folders
from panelrisk.sources.replay import read_stream
from panelrisk.sources.schemas import INCIDENTS, RESIDENTS, VITALS
from panelrisk.sources.tables import write_table
from panelrisk.streaming.job import StreamJob
from panelrisk.streaming.links import ADMISSIONS_SCHEMA, HospitalLinks
from panelrisk.streaming.rollups import (
    INCIDENTS_SCHEMA,
    VITALS_SCHEMA,
    WeeklyClaims,
    WeeklyVitals,
)
from panelrisk.streaming.savings import DECISIONS_SCHEMA, StrategySavings
from panelrisk.streaming.scoring import LiveScoring


def build_dataset(spark: SparkSession, args: Namespace) -> None:
    """Build the weekly training table from raw tables."""
    options = {
        name: getattr(args, name)
        for name in ("vital_types", "cutoff", "strict", "by_week", "time_formats")
    }
    features.build_dataset(
        spark, args.data, args.output, _period_from_args(args), **options
    )


def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Ingest a text feed of measurements into a typed vitals table."""
    features.ingest_feed(spark, args.input, args.output, args.time_formats)


def load_exports(spark: SparkSession, args: Namespace) -> None:
    """Write clinical exports with parsed timestamps, and print how many could not be parsed."""
    formats = dict.fromkeys(exports.EXPORTED_TABLES, args.time_formats)
    report = exports.load_exports(spark, args.data, args.output, formats)
    report.filter(report.month == exports.UNREADABLE).select(
        "table_name", "column_name", "row_count"
    ).show()


def audit_tables(spark: SparkSession, args: Namespace) -> None:
    """Check the raw tables' grain and referential integrity, write the failing rows and print their counts."""
    report = audit.audit_tables(spark, args.data, args.output)
    report.orderBy("table_name", "rule").show(report.count())


def weekly_vitals(spark: SparkSession, args: Namespace) -> None:
    """Write weekly statistics for each vital type, in long and wide format."""
    features.write_weekly_vitals(spark, args.data, args.output, args.time_formats)


def weekly_assessments(spark: SparkSession, args: Namespace) -> None:
    """Write weekly metrics for each assessed activity, in long and wide format."""
    features.write_weekly_assessments(spark, args.data, args.output, args.time_formats)


def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile a raw table, write the report and print its summary."""
    _PROFILES[args.table](spark, args.data, args.output, args.time_formats)[
        "summary"
    ].show(vertical=True)


def profile_dataset(spark: SparkSession, args: Namespace) -> None:
    """Profile a training table, write the report and print its summary."""
    profiles.profile_dataset(spark, args.dataset, args.output)["summary"].show(
        vertical=True
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the two-stage model, and print its held-out metrics."""
    metrics = training.train_model(
        spark, args.dataset, args.model, family=_model_family_from_args(args, "logit")
    )
    print(json.dumps(metrics, indent=2))


def list_runs(spark: SparkSession, args: Namespace) -> None:
    """Print the parameters, metrics and convergence of every training run in a model directory."""
    history = runs.load_run_history(spark, args.model)
    history.show(history.count(), vertical=True)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare the main model with the baselines, and export predictions and metrics."""
    metrics = training.compare_models(
        spark,
        args.dataset,
        args.output,
        _model_family_from_args(args, "boosted"),
        args.mark_missing,
    )
    ranking_metrics = metrics.filter(metrics.metric.isin("pr_auc", "f1_macro"))
    ranking_metrics.orderBy("stage", "split", "model_rank").show(truncate=False)


def replay_retraining(spark: SparkSession, args: Namespace) -> None:
    """Run a walk-forward backtest on a training table, and print metrics and savings per fold."""
    settings = args.first_weeks, args.fold_weeks, _costs(args)
    folds = backtest.run_walk_forward_backtest(
        spark, args.dataset, args.output, *settings
    )
    folds.orderBy("fold").show(folds.count())


def try_cost_policy(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the cost-sensitive intervention policy on held-out weeks, and print the savings."""
    backtest.evaluate_cost_policy(spark, args.dataset, args.output, _costs(args))[
        "savings"
    ].show()


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of resident-weeks with a saved model."""
    scoring.score_table(spark, args.model, args.input, args.output)


def score_week(spark: SparkSession, args: Namespace) -> None:
    """Rank residents by risk for a single week, from raw tables."""
    scoring.score_week(
        spark,
        args.model,
        args.data,
        args.week,
        args.output,
        args.vital_types,
        args.time_formats,
    )


def validate_costs(spark: SparkSession, args: Namespace) -> None:
    """Write and print the best strategies' savings relative to the no-action baseline."""
    validation.validate_costs(
        spark,
        args.output,
        args.decisions,
        args.claim_export,
        args.type_export,
        args.main_model,
        _costs(args),
    ).show(truncate=False)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the end-to-end pipeline from raw tables to savings."""
    settings = (
        _period_from_args(args),
        args.vital_types,
        _model_family_from_args(args, "logit"),
        _costs(args),
        args.time_formats,
    )
    end_to_end.raw_to_savings(spark, args.data, args.output, *settings).show(
        truncate=False
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Build an incremental training table from delivery 0, or merge a later delivery into it."""
    dataset = IncrementalDataset(spark, args.store)
    events = [
        table.read(spark, args.data, args.time_formats) for table in (VITALS, INCIDENTS)
    ]
    if args.delivery == 0:
        dataset.build(
            RESIDENTS.read(spark, args.data, args.time_formats),
            *events,
            _period_from_args(args),
            args.vital_types,
        )
    else:
        dataset.merge(args.delivery, *events)
    if args.export:
        write_table(dataset.read(), args.export)


def register_incidents(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of new and amended reports into the incident register."""
    register = IncidentRegister(spark, args.store)
    register.apply(INCIDENTS.read(spark, args.data, args.time_formats))
    if args.export:
        write_table(register.weekly_claims(), args.export)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print a job's store directories superseded by compaction, which can be deleted while the job is stopped."""
    for path in list_superseded_folders(spark, args.store):
        print(path)


def stream_vitals(spark: SparkSession, args: Namespace) -> None:
    """Update weekly vital statistics from a file stream of measurements."""
    _run_stream(WeeklyVitals(spark, args.store), args, (args.input, VITALS_SCHEMA))


def stream_claims(spark: SparkSession, args: Namespace) -> None:
    """Update weekly claim counts from a file stream of incidents."""
    _run_stream(WeeklyClaims(spark, args.store), args, (args.input, INCIDENTS_SCHEMA))


def stream_links(spark: SparkSession, args: Namespace) -> None:
    """Join the incident stream with the hospital admission stream."""
    inputs = (args.input, INCIDENTS_SCHEMA), (args.admissions, ADMISSIONS_SCHEMA)
    _run_stream(HospitalLinks(spark, args.store), args, *inputs)


def stream_scoring(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of resident-weeks and update the expected claims per facility."""
    job = LiveScoring(spark, args.store, args.model)
    _run_stream(job, args, (args.input, job.schema))


def stream_savings(spark: SparkSession, args: Namespace) -> None:
    """Update each strategy's weekly savings from a file stream of decisions."""
    _run_stream(
        StrategySavings(spark, args.store, _costs(args)),
        args,
        (args.input, DECISIONS_SCHEMA),
    )


def _run_stream(job: StreamJob, args: Namespace, *inputs: tuple[str, str]) -> None:
    streams = [
        read_stream(job.spark, path, schema, args.files_per_batch)
        for path, schema in inputs
    ]
    job.start(*streams, every=args.every).awaitTermination()
    if args.export:
        write_table(job.result(), args.export)


def _period_from_args(args: Namespace) -> Period:
    return Period(args.start, args.end)


def _model_family_from_args(args: Namespace, default: str) -> Family:
    return Family.named(args.family or default, args.trees, args.seed)


def _costs(args: Namespace) -> CostModel:
    return CostModel(
        mitigation=args.mitigation, intervention_cost=args.intervention_cost
    )


_PROFILES = {
    "residents": profiles.profile_residents,
    "incidents": profiles.profile_incidents,
    "vitals": profiles.profile_vitals,
}

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS: dict[str, dict[str, Any]] = {
    "data": {"required": True, "help": "folder of raw tables, each named NAME.parquet"},
    "dataset": {"required": True, "help": "stored weekly training table"},
    "input": {"required": True, "help": "Parquet file or folder to read"},
    "output": {
        "required": True,
        "help": "where to store the result, in place of an earlier one",
    },
    "model": {"required": True, "help": "folder of the model bundle"},
    "store": {
        "required": True,
        "help": "folder that keeps the job's tables and progress between runs",
    },
    "admissions": {
        "required": True,
        "help": "folder in which hospital admissions arrive",
    },
    "table": {"required": True, "choices": list(_PROFILES)},
    "week": {
        "required": True,
        "help": "any day of the week to score",
        **_DATE_ARG_KWARGS,
    },
    "delivery": {
        "required": True,
        "type": int,
        "help": "number of this delivery, counting from 0",
    },
    "start": {
        "default": MODELLING_PERIOD.start,
        "help": "earliest Monday (default: %(default)s)",
        **_DATE_ARG_KWARGS,
    },
    "end": {
        "default": MODELLING_PERIOD.end,
        "help": "latest Monday (default: %(default)s)",
        **_DATE_ARG_KWARGS,
    },
    "cutoff": {
        "help": "end of open stays (default: the latest date of any stay)",
        **_DATE_ARG_KWARGS,
    },
    "vital-types": {
        "nargs": "+",
        "metavar": "TYPE",
        "help": "types to make features of (default: all found)",
    },
    "time-formats": {
        "nargs": "+",
        "default": [],
        "metavar": "PATTERN",
        "help": "further formats, as MM/dd/yyyy",
    },
    "strict": {
        "action": "store_true",
        "help": "label by the following calendar week only",
    },
    "by-week": {"action": "store_true", "help": "store one folder per week"},
    "family": {
        "choices": ["logit", "boosted", "forest"],
        "help": "kind of model (default: logit; boosted to compare)",
    },
    "trees": {
        "type": int,
        "help": "trees per stage (default: 400 to 600, by family and stage)",
    },
    "first-weeks": {
        "type": int,
        "default": 26,
        "help": "weeks that the first model is trained on",
    },
    "fold-weeks": {
        "type": int,
        "default": 13,
        "help": "weeks from one retraining to the next",
    },
    "seed": {"type": int, "default": DEFAULT_SEED},
    "mark-missing": {
        "action": "store_true",
        "help": "treat a missing category as a level of its own",
    },
    "decisions": {"help": "table of per-strategy predictions"},
    "claim-export": {
        "help": "occurrence predictions, used when there are no decisions"
    },
    "type-export": {"help": "type predictions, used when there are no decisions"},
    "main-model": {
        "default": validation.MAIN_MODEL,
        "help": "model to take from the exports",
    },
    "mitigation": {
        "type": float,
        "default": STANDARD_COSTS.mitigation,
        "help": "share saved on a foreseen claim",
    },
    "intervention-cost": {
        "type": float,
        "default": STANDARD_COSTS.intervention_cost,
        "help": "cost of one flag",
    },
    "every": {
        "help": "keep running, one batch per interval such as '1 minute' (default: catch up and stop)"
    },
    "files-per-batch": {"type": int},
    "export": {"help": "also write the current result here as a plain Parquet table"},
}

_INPUT_OPTIONS = "data time-formats"
_BUILD_OPTIONS = "start end vital-types"
_TRAINING_OPTIONS = "family trees seed"
_COST_OPTIONS = "mitigation intervention-cost"
_STREAMING_OPTIONS = "input store every files-per-batch export"
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    build_dataset: f"{_INPUT_OPTIONS} output {_BUILD_OPTIONS} cutoff strict by-week",
    ingest_feed: "input output time-formats",
    load_exports: f"{_INPUT_OPTIONS} output",
    audit_tables: "data output",
    weekly_vitals: f"{_INPUT_OPTIONS} output",
    weekly_assessments: f"{_INPUT_OPTIONS} output",
    profile: f"table {_INPUT_OPTIONS} output",
    profile_dataset: "dataset output",
    train: f"dataset model {_TRAINING_OPTIONS}",
    list_runs: "model",
    compare: f"dataset output {_TRAINING_OPTIONS} mark-missing",
    replay_retraining: f"dataset output first-weeks fold-weeks {_COST_OPTIONS}",
    try_cost_policy: f"dataset output {_COST_OPTIONS}",
    score: "model input output",
    score_week: f"model {_INPUT_OPTIONS} week output vital-types",
    validate_costs: f"output decisions claim-export type-export main-model {_COST_OPTIONS}",
    run: f"{_INPUT_OPTIONS} output {_BUILD_OPTIONS} {_TRAINING_OPTIONS} {_COST_OPTIONS}",
    refresh: f"{_INPUT_OPTIONS} store delivery {_BUILD_OPTIONS} export",
    register_incidents: f"{_INPUT_OPTIONS} store export",
    superseded: "store",
    stream_vitals: _STREAMING_OPTIONS,
    stream_claims: _STREAMING_OPTIONS,
    stream_links: f"{_STREAMING_OPTIONS} admissions",
    stream_scoring: f"{_STREAMING_OPTIONS} model",
    stream_savings: f"{_STREAMING_OPTIONS} {_COST_OPTIONS}",
}


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the CLI arguments. The result's ``command`` is the handler, called as ``command(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="panelrisk", description="Weekly claim risk for care-facility residents."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(command=command)
        for option in options.split():
            subcommand.add_argument(f"--{option}", **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse(argv)
    with build_session(f"panelrisk {args.command.__name__}") as spark:
        args.command(spark, args)
