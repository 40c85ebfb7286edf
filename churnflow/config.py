"""Defaults shared by the jobs.  Every job takes these as keyword arguments."""

from __future__ import annotations

# Numerical guard added to every ratio denominator: r(a, b) = a / (b + EPSILON).
EPSILON = 1e-6

# The listening "recent" period starts this many days before the latest log date.
LOOKBACK_DAYS = 15

# Plausible stated ages, both ends included, and the age used when none is plausible.
AGE_MIN = 10.0
AGE_MAX = 90.0
DEFAULT_AGE = 28.0

# Age bands: left-closed [lower, upper) intervals; anything at or above 80 is "Unknown".
AGE_BANDS = [
    (0.0, 18.0, "0-18"),
    (18.0, 25.0, "19-25"),
    (25.0, 35.0, "26-35"),
    (35.0, 50.0, "36-50"),
    (50.0, 80.0, "51-80"),
]
AGE_UNKNOWN = "Unknown"

# Word used for a missing gender after cleaning, and for a missing category level.
GENDER_MISSING = "unknown"
CATEGORY_MISSING = "nan"

# Tokens that mean "missing" in landing CSV files (compared exactly, after no trimming).
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "null", "None", "nan", "NaN", "n/a", "#N/A", "<NA>"]

# Source columns that stay text even when they look numeric.
TEXT_COLUMNS = ["msno", "gender", "payment_method_id", "city", "registered_via"]

KEY = "msno"
LABEL = "is_churn"

# Columns never used as model inputs (the key, the target and raw dates).
UNUSED_COLUMNS = ["msno", "transaction_date", "membership_expire_date", "date", "is_churn"]

# Nominal model inputs; payment_method_id is rolled up before the model sees it.
CATEGORICAL_COLUMNS = ["city", "gender", "registered_via", "age_group", "payment_method_id"]
MASTER_CATEGORICAL = ["city", "gender", "registered_via"]

# Boosted-tree settings of the production model.
N_SPLITS = 5
RANDOM_STATE = 42
N_ESTIMATORS = 1000
LEARNING_RATE = 0.05
NUM_LEAVES = 31
MIN_ROWS_PER_LEAF = 20
MAX_BINS = 255
MAX_TRAINING_ROWS = 200_000
THRESHOLD = 0.5
