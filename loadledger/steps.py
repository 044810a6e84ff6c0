"""Audit log labels and messages. Dashboards and alerts match on them, so keep them stable."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, try_element_at, when

# Load step labels, in execution order. Step 4 is logged as CHECK_DUPLICATES if it finds duplicates.
READ = "load csv from source"
CHECK_COLUMNS = "check missing_columns"
CHECK_NULLS = "check null_columns"
REMOVE_DUPLICATES = "remove duplicate"
CHECK_DUPLICATES = "check duplicates"
PARSE_DATE = "cast order date"
DERIVE_MONTH = "convert to date only"
WRITE = "write parquet"

# Step output targets.
IN_MEMORY = "spark dataframe"
ON_STORAGE = "spark parquet"

# Data quality messages and prefixes, and the separator for column names listed after a prefix.
MISSING_COLUMNS_PREFIX = "Missing columns: "
NULL_COLUMNS_PREFIX = "Null columns: "
DUPLICATES_PREFIX = "Duplicate rows found: "
NAME_SEPARATOR = "|"
NO_ROWS_MESSAGE = "No rows read"
NO_ROWS_LEFT_MESSAGE = "No rows left after dropping those with nulls"

STEP_NUMBERS = {
    READ: 1,
    CHECK_COLUMNS: 2,
    CHECK_NULLS: 3,
    REMOVE_DUPLICATES: 4,
    CHECK_DUPLICATES: 4,
    PARSE_DATE: 5,
    DERIVE_MONTH: 6,
    WRITE: 7,
}
LAST_STEP = STEP_NUMBERS[WRITE]
WARNING_LABELS = (CHECK_NULLS, CHECK_DUPLICATES)


def step_number() -> Column:
    """Return an audit record's step number, or null for records written by other jobs."""
    label_to_number = create_map(
        *(lit(item) for pair in STEP_NUMBERS.items() for item in pair)
    )
    return try_element_at(label_to_number, col("sub_process_name"))


def labelled(label: str) -> Column:
    """Return a predicate matching audit records with the given step label."""
    return col("sub_process_name") == label


def rows_after(label: str) -> Column:
    """Return an aggregate for the maximum row count a step reported in a run's audit records."""
    return F.max(when(labelled(label), col("record_insert"))).cast("bigint")


def is_fatal() -> Column:
    """Return a predicate matching error records other than null or duplicate warnings."""
    return ~col("sub_process_name").isin(*WARNING_LABELS)
