"""Row and column cleaning: names, whitespace, NaN, duplicates, key filters."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letralake.functions.numbers import at_or_above
from letralake.functions.numbers import nan_to_null as nan_to_null_expr
from letralake.functions.text import standard_name, strip


class ColumnNameCollision(ValueError):
    """Two columns of one table map to the same standardized name."""


def standard_names(columns: list[str]) -> list[str]:
    """Standardized names for `columns`, failing on collisions."""
    names = [standard_name(c) for c in columns]
    owners: dict[str, list[str]] = defaultdict(list)
    for original, new in zip(columns, names):
        owners[new].append(original)
    clashes = {new: olds for new, olds in owners.items() if len(olds) > 1}
    if clashes:
        detail = "; ".join(f"{olds!r} -> {new!r}" for new, olds in sorted(clashes.items()))
        raise ColumnNameCollision(f"column names collide after standardizing: {detail}")
    return names


def standardize_names(df: DataFrame) -> DataFrame:
    """Lower-case, strip and underscore every column name; reject collisions.

    Works on the schema only, so it starts no Spark job.
    """
    return df.toDF(*standard_names(df.columns))


def _is_string(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.StringType, T.VarcharType, T.CharType))


def _is_float(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.FloatType, T.DoubleType))


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip Unicode whitespace from both ends of every string column.

    One projection; non-string columns pass through untouched.
    """
    return df.select(
        *[strip(F.col(f"`{f.name}`")).alias(f.name) if _is_string(f) else F.col(f"`{f.name}`") for f in df.schema.fields]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating column."""
    return df.select(
        *[nan_to_null_expr(F.col(f"`{f.name}`")).alias(f.name) if _is_float(f) else F.col(f"`{f.name}`") for f in df.schema.fields]
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls equal, NaN equal).

    Spark plans this as a hash aggregate on all columns with a map-side partial
    step, so exact copies collapse before the shuffle and a hot key in any one
    column does not skew it: rows are spread by the hash of the whole row.
    """
    return df.dropDuplicates()


def filter_complete_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose `keys` are all non-null; an empty string counts as present."""
    return df.dropna(how="any", subset=keys)


def classify_by_cutoff(df: DataFrame, score: str, cutoff: float, output: str) -> DataFrame:
    """Add `output`: 1 when `score` reaches `cutoff` (inclusive), 0 below, null if unknown."""
    return df.withColumn(output, at_or_above(score, cutoff))


def limit_rows(df: DataFrame, n: int | None) -> DataFrame:
    """At most `n` rows in no particular order; None means no cap and 0 gives none."""
    if n is None:
        return df
    if n < 0:
        raise ValueError("a row cap cannot be negative")
    return df.limit(n)
