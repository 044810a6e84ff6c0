"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements."""

SIX = "order_id, product, quantity_ordered, price_each, order_date, purchase_address"
ORDER_COLUMN_NAMES = "['" + SIX.replace(", ", "', '") + "']"
HEADER = """['Order ID', 'Product', 'Quantity Ordered', 'Price Each', 'Order Date',
    'Purchase Address']"""

FINGERPRINT = f"sha256(concat_ws('||', {SIX}))"
NULL_COUNT = f"(6 - list_count([{SIX}]))"
IS_HEADER_ROW = f"([{SIX}] IS NOT DISTINCT FROM {HEADER})"
IS_QUANTITY = """(regexp_full_match(quantity_ordered, '[0-9]{1,9}')
    AND regexp_matches(quantity_ordered, '[1-9]'))"""
IS_PRICE = "regexp_full_match(price_each, '[0-9]{1,9}([.][0-9]{1,2})?')"

ORDER_TIME = r"""(CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d\d ([01]\d|2[0-3]):[0-5]\d')
    THEN try_strptime(order_date[1:6] || '20' || order_date[7:], '%m/%d/%Y %H:%M') END)"""
ORDER_MONTH = f"strftime({ORDER_TIME}, '%Y-%m')"

IS_FATAL = "sub_process_name NOT IN ('check null_columns', 'check duplicates')"
STEP_LABELS = """['load csv from source', 'check missing_columns', 'check null_columns',
    'remove duplicate', 'cast order date', 'convert to date only', 'write parquet']"""
STEP_NO = f"""(CASE WHEN sub_process_name = 'check duplicates' THEN 4
    ELSE list_position({STEP_LABELS}, sub_process_name) END)::INTEGER"""

# Every non-blank CSV line, parsed into fields and paired with its file's header fields.
CSV_LINES = r"""(
    SELECT *, line_no = min(line_no) OVER file AS is_header,
           arg_min(fields, line_no) OVER file AS header
    FROM (
        SELECT folder, file_name, line_no, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f)) AS fields
        FROM csv_lines
        WHERE file_name LIKE '%.csv' AND file_name[1] NOT IN ('_', '.')
              AND regexp_matches(line_text, '[^ ]'))
    WINDOW file AS (PARTITION BY folder, file_name))"""


def distinct_rows(table: str) -> str:
    """Build a subquery for the distinct order rows of ``table``."""
    return f"(SELECT DISTINCT {SIX} FROM {table})"


def cleansed(table: str) -> str:
    """Build a subquery for the distinct order rows of ``table`` with order timestamp and month."""
    derived_columns = f"{ORDER_TIME} AS order_date_new, {ORDER_MONTH} AS report_month"
    return f"(SELECT *, {derived_columns} FROM {distinct_rows(table)})"


def csv_round_trip(table: str) -> str:
    """Build a subquery that simulates a CSV round trip of order rows: empty strings become null."""
    return f"(SELECT nullif(COLUMNS(*), '') FROM (SELECT {SIX} FROM {table}))"


def parse_log_time(column: str, separator: str = " ") -> str:
    """Build an expression that parses a log ``column`` as a timestamp, or null if it is invalid."""
    pattern = (
        rf"\d{{4}}-\d\d-\d\d{separator}([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?"
    )
    return f"if(regexp_full_match({column}, '{pattern}'), try_cast({column} AS TIMESTAMP), NULL)"


def latest_lines(table: str) -> str:
    """Build a subquery for the latest version of each order line in ``table``."""
    return f"""(
        SELECT {SIX}, arrived_at FROM {table}
        WHERE order_id <> 'Order ID' AND product IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY order_id, product
            ORDER BY arrived_at DESC, quantity_ordered DESC NULLS LAST, price_each DESC NULLS LAST,
                     order_date DESC NULLS LAST, purchase_address DESC NULLS LAST))"""
