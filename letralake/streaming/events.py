"""Structured Streaming over folders of student event files.

An inbox holds one JSON document per `*.json` file.  A drain reads whatever
files are pending with `trigger(availableNow=True)`, lands them in the
streamed Bronze folder and stops; the checkpoint's source log records which
files were taken, so a file is landed once however often the drain runs.

Each micro-batch is written to its own folder, named by the id that Spark keeps
in the checkpoint and by batch id, and replaces that folder: a batch that is
re-run after a failure (Spark replays the same files under the same ids)
overwrites its own partial output instead of adding rows.  Earlier batches are
never touched, nor are those of another checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letralake.functions.events import EVENT_FIELDS
from letralake.functions.text import strip
from letralake.operators.literacy import (
    SILVER_STUDENT_COLUMNS,
    CodeTables,
    events_as_students,
    parse_events,
    silver_students,
    union_batch_stream,
)
from letralake.plans.jobs import EVENT_TABLE, STREAMED_EVENT_SCHEMA, landed_events, read_streamed_bronze
from letralake.sources.lake import BRONZE, SILVER, Lake
from letralake.sources.landed import in_years
from letralake.sources.paths import local_path

EVENT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("recebido_em", T.TimestampType()),
        T.StructField("conteudo", T.StringType()),
    ]
)

# The columns of Spark's source of binary files.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Spark looks up every file of a batch by its own path, in up to 10,000 tasks, and reads some 30 files
# in a task.  Starting so many tasks takes far longer than the files do.
SMALL_FILE_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.files.openCostInBytes": "128k",
}


def small_file_session(spark: SparkSession) -> SparkSession:
    """A session like `spark` for streams over many small files, which take their settings from the session they are read in."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **SMALL_FILE_CONF}.items():
        if session.conf.isModifiable(key) and session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def event_files(
    spark: SparkSession,
    inbox: str,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """A stream of event files: arquivo (file name), recebido_em (file time), conteudo.

    Only names ending in '.json' are read, each file whole as one row.  They are read as
    binary files, since the text source copies the Hadoop settings for every file.  With
    `archive_dir`, files of completed batches are moved there (Spark archives a
    batch's files when a later batch runs).
    """
    reader = small_file_session(spark).readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.json")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(inbox).select(
        F.col("_metadata.file_name").alias("arquivo"),
        F.col("_metadata.file_modification_time").alias("recebido_em"),
        F.col("content").cast("string").alias("conteudo"),
    )


class EventDrain:
    """Drain an inbox of event files into the streamed Bronze folder of a lake.

    `inbox` is a folder, or a stream with the columns of event_files().
    `on_landed(landed, batch_id)` runs after a batch is landed, with the batch's
    parsed rows read back; it is where Silver and Gold are refreshed.  It must
    be safe to repeat, since a failed batch is re-run under the same id.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str | DataFrame,
        lake: Lake,
        checkpoint: str | None = None,
        max_files_per_trigger: int | None = None,
        archive_dir: str | None = None,
        on_landed: Callable[[DataFrame, int], None] | None = None,
    ):
        self.spark = spark
        self.inbox = inbox
        self.lake = lake
        self.checkpoint = checkpoint or f"{lake.root}/_checkpoints/streamed_bronze"
        self.max_files_per_trigger = max_files_per_trigger
        self.archive_dir = archive_dir
        self.on_landed = on_landed
        self.batches: list[int] = []
        self._query_id: Future[str] = Future()

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        path = landed_events(self.lake).write_batch(batch, self._query_id.result(), batch_id)
        self.batches.append(batch_id)
        if self.on_landed is not None:
            landed = self.spark.read.schema(STREAMED_EVENT_SCHEMA).option("recursiveFileLookup", "true")
            self.on_landed(landed.parquet(path), batch_id)

    def run(self) -> list[int]:
        """Process every pending file, then stop.  Returns the batch ids this run landed."""
        self._query_id = Future()
        files = self.inbox
        if isinstance(files, str):
            files = event_files(self.spark, files, self.max_files_per_trigger, self.archive_dir)
        parsed = parse_events(files, keep=("arquivo", "conteudo"))
        parsed = parsed.withColumn("conteudo", F.when(F.col("corrupt"), F.col("conteudo")))
        query = (
            parsed.writeStream.foreachBatch(self._land)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        self._query_id.set_result(str(query.id))  # the first batch waits for it
        query.awaitTermination()
        return list(self.batches)


# --------------------------------------------------------------------------- Silver merge


def touched_years(landed: DataFrame) -> DataFrame:
    """Distinct years (null included) of the parsable events of a landed batch."""
    return landed.where(~F.col("corrupt")).select("ano").distinct()


def merge_into_silver(lake: Lake, codes: CodeTables, landed: DataFrame) -> None:
    """Rebuild the Silver student years touched by `landed` from all of Bronze.

    Rows in different years are never equal, so cleaning and de-duplicating one
    year at a time gives exactly the rows a full rebuild would; the result
    replaces only those year partitions (dynamic partition overwrite).  Bronze
    keeps years apart, so only files of the touched years are opened.  The write
    is idempotent, so replaying a batch changes nothing.
    """
    years = [row["ano"] for row in touched_years(landed).collect()]
    if not years:
        return
    events = read_streamed_bronze(lake, years=years)
    if lake.exists(BRONZE, EVENT_TABLE):
        documents = parse_events(lake.read(BRONZE, EVENT_TABLE))
        events = events.unionByName(documents.where(in_years(F.col("ano"), years)))
    stacked = union_batch_stream(lake.read(BRONZE, "alunos", years=years), events_as_students(events, codes.rede))
    rebuilt = silver_students(stacked, codes).select(*SILVER_STUDENT_COLUMNS)
    (
        rebuilt.hint("rebalance", "ano").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ano")
        .parquet(lake.path(SILVER, "alunos"))
    )


# --------------------------------------------------------------------------- live views


def running_counts(events: DataFrame) -> DataFrame:
    """Streaming counts per (ano, id_municipio, rede) of distinct parsable events.

    Identical parsed events count once: streaming de-duplication keeps every
    event seen in its state store, partitioned by the event's hash across the
    cluster, so a replay arriving at any later time is still recognised.
    """
    parsed = parse_events(events, keep=()).where(~F.col("corrupt")).select(*EVENT_FIELDS)
    unique = parsed.dropDuplicates(EVENT_FIELDS)
    return unique.groupBy(
        F.col("ano"), strip(F.col("id_municipio")).alias("id_municipio"), strip(F.col("rede")).alias("rede")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("presenca") == "1").alias("present"),
        F.count_if(F.col("alfabetizado") == "1").alias("literate"),
    )


def run_to_table(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "complete") -> None:
    """Run a streaming aggregate over what is available and keep its latest result at `path`.

    In complete mode each micro-batch carries the whole current result, which
    replaces the table; the aggregate's state lives in the checkpoint.
    """

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def land_arrivals(events: DataFrame, path: str, checkpoint: str) -> None:
    """Append each arriving event document, parsed, to an arrivals table."""
    parsed = parse_events(events, keep=("arquivo", "recebido_em"))
    query = (
        parsed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()


def utc_day(timestamp: str) -> Column:
    """The UTC calendar day, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def arrivals_per_day(arrivals: DataFrame) -> DataFrame:
    """Per UTC day of arrival: files, bad files, and events arriving for the first time.

    An event's first arrival is the earliest arrival of any file with the same
    twelve parsed fields; it is found with one aggregate keyed by the event
    (combined map-side), and then counted on its day.
    """
    per_day = arrivals.groupBy(utc_day("recebido_em").alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("corrupt")).alias("bad_files")
    )
    firsts = (
        arrivals.where(~F.col("corrupt"))
        .groupBy(*EVENT_FIELDS)
        .agg(F.min("recebido_em").alias("first_arrival"))
        .groupBy(utc_day("first_arrival").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_events"))
    )
    out = per_day.join(firsts, "day", "left")
    return out.select(
        "day",
        F.col("files").cast("bigint"),
        F.col("bad_files").cast("bigint"),
        F.coalesce(F.col("new_events"), F.lit(0)).cast("bigint").alias("new_events"),
    )


def event_table_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a table of landed event documents (arquivo, recebido_em, conteudo).

    `location` is a Parquet folder that producers add files to, each new file
    picked up once; a single `<name>.parquet` file is streamed from its folder
    with a file-name filter.
    """
    reader = spark.readStream.schema(EVENT_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = local_path(location)
    if local is not None and os.path.isfile(local):
        folder, name = os.path.split(location.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)
