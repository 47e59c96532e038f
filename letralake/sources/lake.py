"""Layered lakehouse storage: one folder per table under `{root}/{layer}/`.

Every replacement of a table is a new folder of Parquet files beside the earlier
ones, and readers take the newest one that is complete.  So a table is replaced
at once, readers never meet a half-written one, and a failed write changes
nothing.  Earlier copies stay until `expire` or the lake's owner deletes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letralake.sources.landed import STORED_YEAR, apart_by_year, in_years
from letralake.sources.paths import complete_folders, local_data_bytes, note_made, remove_made

BRONZE = "bronze"
SILVER = "silver"
GOLD_DIMENSIONS = "gold/dimensions"
GOLD_FACTS = "gold/facts"
STREAMED_BRONZE = "bronze/streaming/alunos"
METRICS = "metrics"


@dataclass(frozen=True)
class Written:
    """What one table write produced."""

    path: str
    rows: int
    columns: int
    bytes: int


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Summed length of the data files under `path` (0 when there are none).

    Files whose names start with '_' or '.' (commit markers, checksums and
    stream logs) are not data and are skipped by the file listing.  Only file
    metadata is read, never file contents.
    """
    local = local_data_bytes(path)
    if local is not None:
        return local
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        total = files.select(F.sum("length")).first()[0]
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return 0
        raise
    return int(total or 0)


class Lake:
    """Tables of a lakehouse rooted at `root`: `{root}/{layer}/{table}/{copy}/` in Parquet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def copies(self, layer: str, table: str) -> list[str]:
        """The complete copies of a table, oldest first."""
        folder = f"{self.root}/{layer}/{table}"
        return [f"{folder}/{name}" for name in complete_folders(self.spark, folder)]

    def _copy(self, layer: str, table: str, number: int) -> str:
        return f"{self.root}/{layer}/{table}/copy-{number:06d}"

    def path(self, layer: str, table: str) -> str:
        """The folder of the newest copy, or of the first one if there is none yet."""
        return (self.copies(layer, table) or [self._copy(layer, table, 1)])[-1]

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: list[str] | None = None,
        mode: str = "overwrite",
        replace_partitions_only: bool = False,
        by_year: bool = False,
    ) -> Written:
        """Replace (or append to) a table, creating folders as needed.

        An overwrite makes a new copy of the table unless `replace_partitions_only`,
        in which case only the partitions present in `df` are replaced in the
        newest one (dynamic partition overwrite).  The rows written are counted
        from the committed Parquet files, which needs only their footers.  With
        `by_year` no file holds rows of two different `ano`, so that `read` can open
        single years; the rows and columns stay the same.
        """
        path = self.path(layer, table)
        if mode == "overwrite" and not replace_partitions_only:
            number = int(path.rsplit("copy-", 1)[1][:6]) + len(self.copies(layer, table)[:1])
            path = f"{self._copy(layer, table, number)}-{uuid.uuid4().hex[:8]}"
            note_made(path)
        # Rebalancing keeps each partition to a few files, and splits the large ones.
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by) if partition_by else df.write
        if by_year:
            writer = apart_by_year(df).write.partitionBy(STORED_YEAR)
        writer = writer.mode(mode)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic" if replace_partitions_only else "static")
        writer.parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        return Written(path, int(rows), len(df.columns), folder_bytes(self.spark, path))

    def read(self, layer: str, table: str, schema: T.StructType | None = None, years: list[int | None] | None = None) -> DataFrame:
        """Read a table back; with `schema`, columns come in its order and types.

        With `years`, only rows of these `ano` (null being one of its own), and of a
        table written with `by_year` or partitioned by `ano` only their files.
        """
        return self.read_copy(self.path(layer, table), schema, years)

    def read_copy(self, path: str, schema: T.StructType | None = None, years: list[int | None] | None = None) -> DataFrame:
        """Read one copy of a table, as `read` reads the newest."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if years is not None:
            df = df.where(in_years(F.col(STORED_YEAR if STORED_YEAR in df.columns else "ano"), years))
        if schema is not None:
            return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
        return df.drop(STORED_YEAR)

    def expire(self, layer: str, table: str, keep: int = 2) -> list[str]:
        """Delete all copies of a table but the newest `keep`, and say which.

        Only copies that this run wrote are deleted; those of other runs are their
        owner's.  The newest copy always stays, and so do unfinished ones.  Keep
        as many as readers may still be reading.
        """
        if keep < 1:
            raise ValueError("the newest copy of a table can't be removed")
        return [path for path in self.copies(layer, table)[:-keep] if remove_made(self.spark, path)]

    def exists(self, layer: str, table: str) -> bool:
        return bool(self.copies(layer, table))

    def size(self, layer: str, table: str) -> int:
        """Stored bytes of the newest copy of a table."""
        return folder_bytes(self.spark, self.path(layer, table))
