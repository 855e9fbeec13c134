"""Small random tables covering ties, duplicates, nulls and boundary values.

All data here, including the malformed numbers and timestamps, is synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from panelrisk.plans.shared_sql import FEATURES

TEXT = pa.string()
NUMBER = pa.float64()
TIME = pa.timestamp("us")
DAY = pa.date32()

INCIDENT_TYPES = [
    *[
        "Fall",
        " Fall\t",
        "fall",
        "Wound\u00a0",
        "Medication Error",
        "RTH",
        "needs further review",
        "Fight",
    ],
    *[
        "Choking",
        "Burn",
        "nan",
        "NaN",
        "None",
        "NoClaim",
        "Unknown",
        "",
        "\u2003",
        "\uff5e",
        "\U0001f9af",
        None,
    ],
]
VITAL_TYPES = [
    "bp",
    "bp",
    "pulse",
    "pulse",
    "pain",
    "Pulse",
    "BP - Sys.",
    "a`b",
    "dystolic_value",
    "",
    None,
]
NUMERIC_STRINGS = [
    "1",
    " 2 ",
    "3.",
    ".5",
    "+4",
    "-1e1",
    "1e999",
    "98.6F",
    "1d",
    "1,5",
    "nan",
    "inf",
    "\uff17",
    "",
    None,
]
TIMESTAMP_STRINGS = [
    *[
        "2024-03-10 02:30:00",
        "2024-03-05T07:15",
        " 2024-03-05\t",
        "2024-03-05 07:15:00.123456",
        "2024-02-29",
    ],
    *[
        "2023-02-29",
        "2024-03-05 24:00:00",
        "2024-03-05 07:15:60",
        "2024-3-5",
        "2024-03-05 07",
        "0000-01-01",
    ],
    *["2024-03-05 07:15:00+02:00", "2024-03-05 07:15:00.1234567", "pending", "", None],
]
BIRTH_DATES = [
    datetime(1901, 1, 1),
    datetime(1944, 1, 1, 0, 0, 1),
    datetime(2030, 1, 1),
    None,
]
CLASSES = [
    "altercation",
    "choking",
    "elopement",
    "fall",
    "medication_error",
    "return_to_hospital",
    "wound",
]


def write_edge_case_tables(output_dir, seed=0, size=1):
    """Write all tables to ``output_dir``, skewed so one resident has a third of the rows. ``size=0`` writes no rows."""
    rng = random.Random(seed)

    def one_of(*choices):
        return lambda: rng.choice(choices)

    def id_generator(prefix, count):
        return lambda: f"{prefix}{rng.randrange(count)}"

    def nullable(generate, null_rate=0.08):
        return lambda: None if rng.random() < null_rate else generate()

    def random_resident_id():
        return "r0" if rng.random() < 1 / 3 else f"r{rng.randrange(1, 25)}"

    def random_timestamp():
        # Cluster around both ends of the modelling period, a DST transition, and the initial build of a refresh.
        anchor = rng.choice(
            [
                datetime(2023, 10, 2),
                datetime(2024, 3, 10),
                datetime(2024, 10, 1),
                datetime(2025, 1, 6),
            ]
        )
        offset_us = rng.choice([0, 0, 0, 1, -1, 9_000_000_000])
        return anchor + timedelta(
            days=rng.choice([-21, -14, -8, -7, -1, 0, 0, 6, 7, 14]),
            microseconds=offset_us,
        )

    def random_measurement():
        return rng.choice(
            [
                None,
                math.nan,
                math.inf,
                0.0,
                -5.0,
                60.0,
                80.0,
                rng.uniform(50, 150),
                rng.uniform(50, 150),
            ]
        )

    def week_start_generator(n_weeks):
        return lambda: date(2022, 4, 4) + timedelta(weeks=rng.randrange(n_weeks))

    resident = (TEXT, nullable(random_resident_id))
    timestamp = (TIME, nullable(random_timestamp))
    key_columns = {
        "resident_id": resident,
        "facility_id": (TEXT, one_of("A", "A", "B", "", None)),
    }
    episode_columns = {
        **key_columns,
        "effective_date": timestamp,
        "ineffective_date": (TIME, nullable(random_timestamp, 0.2)),
        "created_at": timestamp,
    }
    flag = (pa.int32(), one_of(0, 1))
    split = (TEXT, one_of("val", "test"))
    score = (
        NUMBER,
        one_of(0.0, 0.05, 0.075, 0.3, 0.5, 0.5, 0.49999999999999994, 0.95, 1.0),
    )
    prediction_columns = {
        "resident_id": (TEXT, random_resident_id),
        "week_start": (DAY, week_start_generator(2)),
        "split": split,
        "model": (TEXT, one_of("boosted_main", "boosted_main", "other")),
    }
    claim_type = (
        TEXT,
        one_of("Fall", "fall", "Wound", "Medication Error", "Burn", "Choking", "none"),
    )
    feature_columns = dict.fromkeys(FEATURES, (NUMBER, random_measurement))
    feature_columns |= {
        "bp_std": (NUMBER, one_of(None, math.nan)),
        "pain_std": (NUMBER, one_of(0.1, None)),
    }
    feature_columns |= {"pain_mean": (NUMBER, lambda: float(rng.randrange(11)))}

    table_specs = {
        ("residents", 70): {
            **key_columns,
            "date_of_birth": (TIME, one_of(*BIRTH_DATES)),
            "admission_date": timestamp,
            "discharge_date": (TIME, nullable(random_timestamp, 0.2)),
            "deceased_date": (TIME, nullable(random_timestamp, 0.9)),
        },
        ("vitals", 1500): {
            "vital_id": (pa.int64(), one_of(1, 2, None)),
            **key_columns,
            "vital_type": (TEXT, one_of(*VITAL_TYPES)),
            "value": (NUMBER, random_measurement),
            "dystolic_value": (NUMBER, random_measurement),
            "measured_at": timestamp,
            "created_at": timestamp,
        },
        ("vitals_feed", 400): {
            "vital_id": (TEXT, id_generator("v", 300)),
            **key_columns,
            "vital_type": (TEXT, one_of(*VITAL_TYPES)),
            "value": (TEXT, one_of(*NUMERIC_STRINGS)),
            "created_at": (TEXT, one_of(*TIMESTAMP_STRINGS)),
        },
        ("incidents", 400): {
            "incident_id": (TEXT, nullable(id_generator("i", 300))),
            **key_columns,
            "incident_type": (TEXT, one_of(*INCIDENT_TYPES)),
            "incident_location": (TEXT, one_of("Room", "room", "Unknown", "", None)),
            "occurred_at": timestamp,
            "reported_at": timestamp,
            "created_at": timestamp,
        },
        ("injuries", 300): {
            "injury_id": (TEXT, nullable(id_generator("j", 5))),
            "incident_id": (TEXT, nullable(id_generator("i", 320))),
        },
        ("hospital_admissions", 90): {
            "admission_id": (TEXT, nullable(id_generator("e", 70))),
            **episode_columns,
        },
        ("hospital_transfers", 60): {
            "transfer_id": (TEXT, nullable(id_generator("e", 50))),
            **episode_columns,
        },
        ("adl_responses", 1200): {
            "adl_response_id": (pa.int64(), one_of(1, 2, 3, None)),
            **key_columns,
            "assessment_date": timestamp,
            "activity": (
                TEXT,
                one_of("eating", "eating", "Eating", "mobility", "stairs (opt.)", None),
            ),
            "category": (TEXT, one_of("self", "self", "support", None)),
            "response": (TEXT, one_of(*NUMERIC_STRINGS)),
            "adl_change": (NUMBER, random_measurement),
            "response_status": (
                TEXT,
                one_of("Complete", " complete\u00a0", "Completed", "", None),
            ),
        },
        ("weekly_history", 500): {
            "resident_id": (TEXT, random_resident_id),
            "facility_id": (TEXT, one_of("A", "B", "", "None", "nan", "Unknown", None)),
            "week_start": (DAY, week_start_generator(20)),
            "week_end": (DAY, week_start_generator(1)),
            **feature_columns,
            "target_claim_next_week": (pa.int8(), one_of(0, 0, 1)),
            "target_claim_type_next_week": claim_type,
        },
        ("claim_predictions", 400): {
            **prediction_columns,
            "y_claim_true": flag,
            "p_claim_pred": score,
            "y_claim_pred": flag,
            "threshold_used": score,
        },
        ("type_predictions", 150): {
            **prediction_columns,
            "y_type_true": claim_type,
            "y_type_pred": claim_type,
            "p_type_max": score,
            **{f"p_type__{name}": score for name in CLASSES},
        },
        ("strategy_predictions", 900): {
            "resident_id": resident,
            "week_start": (DAY, nullable(week_start_generator(4))),
            "split": split,
            "strategy": (TEXT, one_of("a", "b", "c", None)),
            "y_claim_true": flag,
            "y_claim_pred": flag,
            "y_type_true": (TEXT, one_of(*INCIDENT_TYPES)),
            "y_type_pred": (TEXT, one_of(*INCIDENT_TYPES)),
        },
    }
    for (name, count), columns in table_specs.items():
        rows = [
            {column: generate() for column, (_, generate) in columns.items()}
            for _ in range(count * size)
        ]
        rows += rng.sample(rows, len(rows) // 8)
        schema = pa.schema([(column, dtype) for column, (dtype, _) in columns.items()])
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        # Write two files so that duplicates also occur across partitions.
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)
