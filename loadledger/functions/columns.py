"""Safe handling of column names that come from file headers."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, escaping any special characters."""
    return col(quote(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Apply :func:`column` to each name."""
    return [column(name) for name in names]


def required_column(df: DataFrame, name: str) -> Column:
    """Return column ``name`` or raise if missing. Case-sensitive, unlike Spark's default."""
    if name not in df.columns:
        raise ValueError(f"No column named {name!r} among {df.columns}")
    return column(name)


def normalize_name(spark: SparkSession, name: str) -> str:
    """Normalize ``name`` for comparison according to the session's case sensitivity."""
    return (
        name
        if spark.conf.get("spark.sql.caseSensitive").lower() == "true"
        else name.lower()
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
