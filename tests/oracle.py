"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every `<name>.parquet` of `folder` as view `name`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places) + 0.0
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), places)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    """Rows in the frame's own column order (names like `rede` and `Rede` may both occur)."""
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in columns]
    return [tuple(row[i] for i in index) for row in rel.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], places: int = 6) -> None:
    """Equal as multisets, doubles compared after rounding to `places`."""
    a = Counter(tuple(_norm(v, places) for v in row) for row in actual)
    e = Counter(tuple(_norm(v, places) for v in row) for row in expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"results differ: {sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
