"""Column names and labels shared across the library."""

RESIDENT_WEEK_KEYS = ["resident_id", "week_start"]

CLAIM_TARGET = "target_claim_next_week"
TYPE_TARGET = "target_claim_type_next_week"

NO_CLAIM = "NoClaim"
UNKNOWN = "Unknown"

OTHER_LABELS = "other_labels"

TRAIN = "train"
VAL = "val"
TEST = "test"
