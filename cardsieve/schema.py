"""Column names and default settings shared by every job."""

# Columns of a payment table.
PCA_COLUMNS = tuple(f"v{index}" for index in range(1, 29))
INPUT_COLUMNS = ("time_s", *PCA_COLUMNS, "amount")
DATA_COLUMNS = (*INPUT_COLUMNS, "is_fraud")

# Model features, in the same order as the model weights.
FEATURE_COLUMNS = (*PCA_COLUMNS, "amount_log", "time_hour")

# Field names for the inputs and label in JSON requests and CSV exports.
RECORD_KEYS = ("Time", *(name.upper() for name in PCA_COLUMNS), "Amount")
CSV_HEADER = (*RECORD_KEYS, "Class")

# Defaults for the random seed, train/test split, cross-validation and SHAP sample size.
SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5
SHAP_SAMPLE_ROWS = 2_000

# Model comparisons flag probabilities above DEFAULT_THRESHOLD. At serving time, a model
# saved without its own threshold flags probabilities at or above SERVICE_THRESHOLD.
DEFAULT_THRESHOLD = 0.5
SERVICE_THRESHOLD = 0.5490231514
SERVICE_MODEL = "best_model"
BASELINE_MODEL = "boosted_trees"
