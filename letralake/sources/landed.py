"""An append-only table of landed batches, kept apart by year and compacted.

Every batch is a folder of its own.  `compact` merges the small files of finished
batches into few, and an index names the merged files of each year and the
last batch of each writer that they cover.  The index is replaced at once, so a
reader sees each row in exactly one place: in a merged file or in a later batch.
A reader that wants some years opens the files of these years only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letralake.sources.paths import complete_folders, data_files, folders_in, note_made, remove_made

# The storage column that keeps files apart; it is in folder names only.
STORED_YEAR = "stored_ano"
INDEX_SCHEMA = "writer string, last_batch long, ano long, file string, bytes long"
# Merged files of half this size or more are left as they are.
FULL_FILE_BYTES = 128 << 20


def apart_by_year(rows: DataFrame) -> DataFrame:
    """Rows with the storage column, dealt so that each year gets few files."""
    return rows.withColumn(STORED_YEAR, F.col("ano")).hint("rebalance", STORED_YEAR)


def in_years(column: Column, years: list[int | None]) -> Column:
    """Whether a year is one of `years`, null being one of its own."""
    known = column.isin([year for year in years if year is not None])
    return known | column.isNull() if None in years else known


def _year_of(path: str) -> int | None:
    name = path.split(f"{STORED_YEAR}=", 1)[1].split("/", 1)[0]
    return int(name) if name.lstrip("-").isdigit() else None


class LandedBatches:
    """Batches of rows with a column `ano` under `root`; one stream writes each `query=` folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch_path(self, writer: str, batch_id: int) -> str:
        return f"{self.root}/query={writer}/batch={batch_id:012d}"

    def write_batch(self, rows: DataFrame, writer: str, batch_id: int) -> str:
        """Land one batch; landing it again replaces it."""
        path = self.batch_path(writer, batch_id)
        note_made(path)
        apart_by_year(rows).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(STORED_YEAR).parquet(path)
        return path

    def _index(self) -> list:
        """The rows of the newest index: merged files, and the last batch of each writer that they cover."""
        copies = complete_folders(self.spark, f"{self.root}/_index")
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.root}/_index/{copies[-1]}").collect() if copies else []

    def _open_batches(self, index: list) -> dict[str, list[str]]:
        """Finished batches that no merged file covers, by writer."""
        covered = {row["writer"]: row["last_batch"] for row in index if row["writer"]}
        found = {}
        for folder in folders_in(self.spark, self.root):
            if folder.startswith("query="):
                names = complete_folders(self.spark, f"{self.root}/{folder}")
                writer = folder.removeprefix("query=")
                found[writer] = [f"{self.root}/{folder}/{name}" for name in names if int(name.removeprefix("batch=")) > covered.get(writer, -1)]
        return {writer: batches for writer, batches in found.items() if batches}

    def _year_folders(self, batches: dict[str, list[str]]) -> list[str]:
        paths = [path for of_writer in batches.values() for path in of_writer]
        return [f"{path}/{name}" for path in paths for name in folders_in(self.spark, path)]

    def paths(self, years: list[int | None] | None = None) -> list[str]:
        """Where the rows are now: merged files and folders of later batches, those of `years` only if given."""
        index = self._index()
        found = [f"{self.root}/{row['file']}" for row in index if row["file"]] + self._year_folders(self._open_batches(index))
        return [path for path in found if years is None or _year_of(path) in years]

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)

    def read(self, schema: T.StructType, years: list[int | None] | None = None) -> DataFrame:
        """All landed rows, or those of `years`."""
        return self._read(self.paths(years), schema)

    def size(self) -> int:
        """Bytes of the files that readers see."""
        return sum(size for path in self.paths() for _, size in data_files(self.spark, path))

    def compact(self, schema: T.StructType, full_file_bytes: int = FULL_FILE_BYTES) -> list[str]:
        """Merge the files of finished batches, year by year; returns the new files.

        `schema` names all stored columns.  Small merged files of the same years are
        merged again, full ones and other years stay as they are.  Without new
        batches nothing changes.  The merged files stay on disk for readers that
        have begun; `remove_merged` deletes them.
        """
        index = self._index()
        batches = self._open_batches(index)
        if not batches:
            return []
        fresh = self._year_folders(batches)
        years = {_year_of(path) for path in fresh}
        merged = [row for row in index if row["file"]]
        again = [row for row in merged if row["ano"] in years and row["bytes"] < full_file_bytes // 2]
        name = f"merged={uuid.uuid4().hex[:12]}"
        note_made(f"{self.root}/{name}")
        rows = self._read([*fresh, *(f"{self.root}/{row['file']}" for row in again)], schema)
        apart_by_year(rows).write.partitionBy(STORED_YEAR).parquet(f"{self.root}/{name}")
        written = [(name + path.rsplit(name, 1)[1], size) for path, size in data_files(self.spark, f"{self.root}/{name}")]
        last = {row["writer"]: row["last_batch"] for row in index if row["writer"]}
        last |= {writer: int(paths[-1].rsplit("batch=", 1)[1]) for writer, paths in batches.items()}
        entries = [(writer, number, None, None, None) for writer, number in last.items()]
        entries += [(None, None, row["ano"], row["file"], row["bytes"]) for row in merged if row not in again]
        entries += [(None, None, _year_of(path), path, size) for path, size in written]
        number = max((int(name[5:11]) for name in folders_in(self.spark, f"{self.root}/_index")), default=0) + 1
        copy = f"{self.root}/_index/copy-{number:06d}-{uuid.uuid4().hex[:8]}"
        note_made(copy)
        self.spark.createDataFrame(entries, INDEX_SCHEMA).coalesce(1).write.parquet(copy)
        return [path for path, _ in written]

    def remove_merged(self) -> list[str]:
        """Delete batches and merged files that newer merged files cover, and say which.

        Only what this run wrote is deleted.  A reader that began before the last
        `compact` may still need these files, so call this when none is left.
        """
        index = self._index()
        used = {row["file"] for row in index if row["file"]}
        removed = [f"{self.root}/_index/{name}" for name in complete_folders(self.spark, f"{self.root}/_index")[:-1]]
        for row in index:
            if row["writer"]:
                folder = f"{self.root}/query={row['writer']}"
                names = complete_folders(self.spark, folder)
                removed += [f"{folder}/{name}" for name in names if int(name.removeprefix("batch=")) <= row["last_batch"]]
        for folder in folders_in(self.spark, self.root):
            if index and folder.startswith("merged="):
                files = [folder + path.rsplit(folder, 1)[1] for path, _ in data_files(self.spark, f"{self.root}/{folder}")]
                removed += [f"{self.root}/{path}" for path in files if path not in used]
        return [path for path in removed if remove_made(self.spark, path)]
