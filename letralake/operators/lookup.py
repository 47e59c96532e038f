"""Lookups against reference tables, with cardinality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def repeated_keys(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values held by more than one row; rows with a null key part are ignored.

    Columns: table_name, key_value (key parts as text joined by '|'), rows and
    distinct_rows (how many of those rows differ in some column).
    """
    everything = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    grouped = (
        df.dropna(how="any", subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(everything).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return grouped.select(
        F.lit(table_name).alias("table_name"),
        key_text.alias("key_value"),
        F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
    )


class RepeatedKeyError(ValueError):
    """A table that must be unique on a key holds that key more than once."""


def assert_unique_keys(df: DataFrame, keys: list[str], table_name: str) -> None:
    """Raise RepeatedKeyError naming one repeated non-null key of `df`, if any.

    Only one offending row reaches the driver.
    """
    offender = repeated_keys(df, keys, table_name).limit(1).collect()
    if offender:
        row = offender[0]
        raise RepeatedKeyError(
            f"{table_name}: key ({', '.join(keys)}) = {row['key_value']!r} is held by "
            f"{row['rows']} rows, {row['distinct_rows']} of them different"
        )


def check_reference_tables(tables: dict[str, tuple[DataFrame, str | list[str]]]) -> dict[str, DataFrame]:
    """Check in one Spark job that several reference tables are unique on their keys.

    `tables` maps a name to (table, key column or columns).  The keys of all
    tables are counted by one aggregate, whatever their sizes, and only a key
    held twice reaches the driver; it raises RepeatedKeyError.  Returns the tables.
    """
    parts = []
    for name, (df, key) in tables.items():
        keys = [key] if isinstance(key, str) else list(key)
        complete = df.dropna(how="any", subset=keys)
        parts.append(complete.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*keys)).alias("k")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    for row in stacked.groupBy("table_name", "k").count().where("count > 1").limit(1).collect():
        df, key = tables[row["table_name"]]
        assert_unique_keys(df, [key] if isinstance(key, str) else list(key), row["table_name"])
    return {name: df for name, (df, _) in tables.items()}


def lookup_join(
    df: DataFrame,
    reference: DataFrame,
    left_key: Column,
    right_key: str,
    columns: dict[str, str],
    drop: tuple[str, ...] = (),
    replace: dict[str, str] | None = None,
) -> DataFrame:
    """Left-join `reference` on left_key = reference[right_key] and append `columns`.

    `columns` maps a reference column to its output name and is appended after
    the data columns; `replace` maps a data column to the reference column whose
    value takes its place in the same position; `drop` lists data columns to
    leave out.  The reference side is renamed to private names first, so a
    reference column that differs from a data column only in case (`Rede` and
    `rede`) never makes a name ambiguous.  A miss or a null key gives nulls.
    The row count of `df` is kept when the reference is unique on its key,
    which callers check with check_reference_tables().  Spark picks the join from
    the sizes of both sides.
    """
    replace = replace or {}
    wanted = list(dict.fromkeys([right_key, *columns, *replace.values()]))
    private = {name: f"__ref_{i}" for i, name in enumerate(wanted)}
    ref = reference.select(*[F.col(f"`{name}`").alias(alias) for name, alias in private.items()])
    joined = df.join(ref, left_key == F.col(private[right_key]), "left")
    kept = []
    for c in df.columns:
        if c in drop:
            continue
        if c in replace:
            kept.append(F.col(private[replace[c]]).alias(c))
        else:
            kept.append(F.col(f"`{c}`"))
    return joined.select(*kept, *[F.col(private[name]).alias(out) for name, out in columns.items()])
