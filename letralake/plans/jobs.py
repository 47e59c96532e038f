"""Batch jobs: land sources in Bronze, rebuild Silver, publish the Gold star schema.

Each job is a sequence of lazy plans ended by writes to a `Lake`.  Layers are
read back from storage rather than carried as lineage, so every stage starts
from a short plan and a lost executor only re-runs work of its own stage.
A failing table is recorded and the other tables still land; Gold is skipped
(and the run ends in an error) when one of its inputs failed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letralake.functions.events import EVENT_SCHEMA
from letralake.operators.clean import limit_rows
from letralake.operators.lookup import assert_unique_keys
from letralake.operators.literacy import (
    SILVER_STUDENT_COLUMNS,
    CodeTables,
    events_as_students,
    parse_events,
    silver_municipalities,
    silver_students,
    silver_targets,
    union_batch_stream,
)
from letralake.operators.star import (
    TARGET_TABLE_OF,
    Facts,
    build_facts,
    check_targets,
    complete_groups,
    dimensions,
    excluded_rows,
    student_groups,
)
from letralake.plans.metrics import RunRecorder
from letralake.sources.landed import LandedBatches, in_years
from letralake.sources.paths import data_files
from letralake.sources.lake import BRONZE, GOLD_DIMENSIONS, GOLD_FACTS, SILVER, STREAMED_BRONZE, Lake
from letralake.sources.tables import SOURCE_TABLES, TARGET_TABLES

EVENT_TABLE = "eventos_alunos"

# Silver tables and the Bronze tables each one is built from.
SILVER_SOURCES = {
    "alunos": ["alunos", "municipios"],
    "municipios": ["municipios", "codigo_uf"],
    "codigo_uf": ["codigo_uf"],
    "meta_alfabetizacao_municipio": ["meta_alfabetizacao_municipio"],
    "meta_alfabetizacao_uf": ["meta_alfabetizacao_uf"],
    "meta_alfabetizacao_brasil": ["meta_alfabetizacao_brasil"],
}
# Layer and name of the stored student counts that Gold is built from.
STUDENT_COUNTS = ("gold/counts", "contagem_alunos")
# Silver tables the Gold star schema reads.
GOLD_INPUTS = ["alunos", *TARGET_TABLES]

SILVER_STUDENT_SCHEMA = T.StructType(
    [
        T.StructField("ano", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in ["id_municipio", "id_escola", "id_aluno", "caderno", "serie", "presenca", "preenchimento_caderno"]],
        T.StructField("proficiencia", T.DoubleType()),
        T.StructField("peso_aluno", T.DoubleType()),
        T.StructField("alfabetizado", T.StringType()),
        T.StructField("ID_Rede", T.LongType()),
        T.StructField("Rede", T.StringType()),
        T.StructField("Municipio", T.StringType()),
        T.StructField("UF", T.StringType()),
    ]
)

# Streamed Bronze: one row per event file, parsed, with the corrupt flag.
STREAMED_EVENT_SCHEMA = T.StructType(
    [T.StructField("arquivo", T.StringType()), *EVENT_SCHEMA.fields, T.StructField("corrupt", T.BooleanType())]
)
# Streamed Bronze keeps the text of corrupt events too, and of no others.
QUARANTINE_SCHEMA = T.StructType([*STREAMED_EVENT_SCHEMA.fields, T.StructField("conteudo", T.StringType())])

GOLD_TABLES = {
    "dim_municipio": GOLD_DIMENSIONS,
    "dim_rede": GOLD_DIMENSIONS,
    "dim_tempo": GOLD_DIMENSIONS,
    "dim_uf": GOLD_DIMENSIONS,
    "fato_alfabetizacao_municipio": GOLD_FACTS,
    "fato_alfabetizacao_uf": GOLD_FACTS,
    "fato_alfabetizacao_brasil": GOLD_FACTS,
}


class StageFailed(RuntimeError):
    """Raised at the end of a run in which some tables failed."""


# --------------------------------------------------------------------------- Bronze


def bronze_ingest(
    read_source: Callable[[str], DataFrame],
    lake: Lake,
    recorder: RunRecorder,
    tables: list[str] = SOURCE_TABLES,
    limit: int | None = None,
) -> DataFrame:
    """Land each source table unchanged in Bronze, replacing the previous copy.

    `limit` lands that many rows of each table at most, for a trial run.
    A failure (reading or writing) is recorded and the next table still lands.
    Returns one row per table: table_name, input_rows, output_rows, columns, succeeded.
    """
    for name in tables:
        try:
            with recorder.stage("bronze", name) as rec:
                source = limit_rows(read_source(name), limit)
                rec.input_rows = source.count()
                written = lake.write(source, BRONZE, name, by_year=name == "alunos" and "ano" in source.columns)
                rec.output_rows = written.rows
                rec.columns = written.columns
                rec.bytes_before = rec.bytes_after = written.bytes
        except Exception:
            continue
    return recorder.frame(lake.spark).where(F.col("stage") == "bronze").select(
        "table_name", "input_rows", "output_rows", "columns", "succeeded"
    )


def read_landed_events(lake: Lake) -> DataFrame:
    """All landed events, parsed: the Bronze event table, if there is one, plus streamed Bronze files."""
    streamed = read_streamed_bronze(lake)
    if lake.exists(BRONZE, EVENT_TABLE):
        return parse_events(lake.read(BRONZE, EVENT_TABLE)).unionByName(streamed)
    return streamed


def quarantined_events(lake: Lake) -> DataFrame:
    """Streamed files that are not one JSON object: arquivo and conteudo, their text as it arrived."""
    return read_streamed_bronze(lake, QUARANTINE_SCHEMA).where("corrupt").select("arquivo", "conteudo")


def landed_events(lake: Lake) -> LandedBatches:
    """Streamed Bronze: the batches of event files landed so far."""
    return LandedBatches(lake.spark, f"{lake.root}/{STREAMED_BRONZE}")


def read_streamed_bronze(lake: Lake, schema: T.StructType = STREAMED_EVENT_SCHEMA, years: list[int | None] | None = None) -> DataFrame:
    """Every event file landed by the stream, or those of `years`: arquivo, the twelve parsed fields, corrupt."""
    return landed_events(lake).read(schema, years)


def compact_streamed_bronze(lake: Lake) -> list[str]:
    """Merge the small files of streamed Bronze into few for each year; returns the new ones."""
    return landed_events(lake).compact(QUARANTINE_SCHEMA)


# --------------------------------------------------------------------------- Silver


@dataclass
class SilverResult:
    students: DataFrame | None
    failed: set[str]


def silver_refresh(lake: Lake, codes: CodeTables, recorder: RunRecorder, events: DataFrame | None = None) -> SilverResult:
    """Rebuild all six Silver tables from Bronze, adding every landed event to the students.

    Student input is the Bronze batch rows plus every parsable event (labels
    turned into codes), stacked by name, then cleaned as one table, so an event
    equal to a batch row after stripping counts once.  Silver students are
    partitioned by `ano` so a stream merge can replace single years.
    """
    failed: set[str] = set()
    events = read_landed_events(lake) if events is None else events

    def attempt(table: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> None:
        try:
            with recorder.stage("silver", table) as rec:
                rec.input_rows = lake.read(BRONZE, table).count()
                rec.bytes_before = lake.size(BRONZE, table)
                if table == "alunos":
                    rec.input_rows += events.where(~F.col("corrupt")).count()
                    rec.bytes_before += lake.size(BRONZE, EVENT_TABLE) + landed_events(lake).size()
                written = lake.write(build(), SILVER, table, partition_by=partition_by)
                rec.output_rows = written.rows
                rec.columns = written.columns
                rec.bytes_after = written.bytes
        except Exception:
            failed.add(table)

    def students() -> DataFrame:
        batch = lake.read(BRONZE, "alunos")
        places = CodeTables.build(
            codes.rede, codes.presenca.table, codes.alfabetizado.table, codes.preenchimento.table,
            municipios=lake.read(BRONZE, "municipios"), check=False,
        )
        assert_unique_keys(places.municipios, ["municipio_id"], "municipios")
        stacked = union_batch_stream(batch, events_as_students(events, codes.rede))
        return silver_students(stacked, places).select(*SILVER_STUDENT_COLUMNS)

    def places(which: int) -> DataFrame:
        return silver_municipalities(lake.read(BRONZE, "municipios"), lake.read(BRONZE, "codigo_uf"))[which]

    attempt("alunos", students, ["ano"])
    attempt("municipios", lambda: places(2))
    attempt("codigo_uf", lambda: places(1))
    for name in TARGET_TABLES:
        attempt(name, lambda name=name: silver_targets(lake.read(BRONZE, name), codes.rede))
    students_df = None if "alunos" in failed else read_silver_students(lake)
    return SilverResult(students_df, failed)


def read_silver_students(lake: Lake) -> DataFrame:
    """Silver students in their published column order (the partition column moves back)."""
    return lake.read(SILVER, "alunos", SILVER_STUDENT_SCHEMA)


# --------------------------------------------------------------------------- Gold


def silver_year_files(lake: Lake) -> dict[int | None, str]:
    """For each year of Silver students a digest of its file names, which every rewrite of the year changes."""
    names: dict[int | None, list[str]] = {}
    for path, _ in data_files(lake.spark, lake.path(SILVER, "alunos")):
        folder, name = path.split("/")[-2:]
        year = folder.removeprefix("ano=")
        names.setdefault(int(year) if year.lstrip("-").isdigit() else None, []).append(name)
    return {year: hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest() for year, found in names.items()}


def count_students(lake: Lake, codes: CodeTables) -> DataFrame:
    """The counts of student_groups() over Silver, recounting only the years whose files have changed.

    The counts are kept as a Gold table with the state of the files that each year was
    counted from, so it doesn't matter which job changed Silver, or how often.
    """
    files = silver_year_files(lake)
    kept, counted = None, {}
    if lake.exists(*STUDENT_COUNTS):
        kept = lake.read(*STUDENT_COUNTS)
        counted = {row["ano"]: row["silver_files"] for row in kept.select("ano", "silver_files").distinct().collect()}
    changed = [year for year, state in files.items() if counted.get(year) != state]
    if kept is None or changed or set(counted) - set(files):
        state = F.create_map(*[F.lit(part) for year, digest in files.items() for part in (str(year), digest)]) if files else F.create_map().cast("map<string,string>")
        fresh = student_groups(lake.read(SILVER, "alunos", SILVER_STUDENT_SCHEMA, years=changed), codes)
        fresh = fresh.withColumn("silver_files", F.try_element_at(state, F.coalesce(F.col("ano").cast("string"), F.lit("None"))))
        if kept is not None:
            fresh = kept.where(in_years(F.col("ano"), [year for year in files if year not in changed])).unionByName(fresh)
        lake.write(fresh, *STUDENT_COUNTS)
    return lake.read(*STUDENT_COUNTS).drop("silver_files")


def gold_star_schema(lake: Lake, codes: CodeTables, recorder: RunRecorder) -> Facts:
    """Build and publish the four dimensions and three facts from Silver.

    Silver students are scanned once, for their counts per municipality and
    network, and of years counted before only those that have changed.  That result
    is small and is stored; the dimensions, the facts and the rows excluded for a
    missing key all come from it.  Repeated target keys fail the job before any
    Gold table is written.
    """
    targets = {name: lake.read(SILVER, name) for name in TARGET_TABLES}
    check_targets({grain: targets[table] for grain, table in TARGET_TABLE_OF.items()})
    groups = count_students(lake, codes)
    facts = build_facts(
        complete_groups(groups),
        targets["meta_alfabetizacao_municipio"],
        targets["meta_alfabetizacao_uf"],
        targets["meta_alfabetizacao_brasil"],
    )
    excluded = int(excluded_rows(groups).first()[0])
    dims = dimensions(groups)
    silver_bytes = lake.size(SILVER, "alunos")
    tables = {
        **dims,
        "fato_alfabetizacao_municipio": facts.municipal,
        "fato_alfabetizacao_uf": facts.state,
        "fato_alfabetizacao_brasil": facts.national,
    }
    for name, frame in tables.items():
        with recorder.stage("gold", name) as rec:
            written = lake.write(frame, GOLD_TABLES[name], name)
            rec.output_rows = written.rows
            rec.columns = written.columns
            rec.bytes_before = silver_bytes
            rec.bytes_after = written.bytes
            if name == "fato_alfabetizacao_municipio":
                rec.excluded_rows = excluded
    return Facts(
        municipal=lake.read(GOLD_FACTS, "fato_alfabetizacao_municipio"),
        state=lake.read(GOLD_FACTS, "fato_alfabetizacao_uf"),
        national=lake.read(GOLD_FACTS, "fato_alfabetizacao_brasil"),
    )


# --------------------------------------------------------------------------- the whole batch path


def batch_bronze_to_gold(
    spark: SparkSession,
    read_source: Callable[[str], DataFrame],
    lake: Lake,
    codes: CodeTables,
    recorder: RunRecorder | None = None,
    land_events: Callable[[], object] | None = None,
) -> Facts:
    """Bronze, then Silver, then Gold, in order; metrics are appended to the lake.

    `land_events` drains pending events into the lake's streamed Bronze, as an
    EventDrain's run() does; a repeated run finds none left.  If a table Gold needs
    failed in Bronze or Silver, the other tables still land, Gold is skipped and
    StageFailed is raised at the end.
    """
    recorder = recorder or RunRecorder()
    bronze_ingest(read_source, lake, recorder)
    if land_events is not None:
        try:
            with recorder.stage("stream", EVENT_TABLE) as rec:
                before = read_streamed_bronze(lake).count()
                land_events()
                landed = read_streamed_bronze(lake)
                rec.input_rows = rec.output_rows = landed.count() - before
                rec.columns = len(landed.columns)
        except Exception:
            pass
    silver = silver_refresh(lake, codes, recorder)
    bronze_failed = recorder.failed("bronze") | recorder.failed("stream")
    gold_blocked = {t for t in GOLD_INPUTS if t in silver.failed or set(SILVER_SOURCES[t]) & bronze_failed}
    if EVENT_TABLE in bronze_failed:
        gold_blocked.add("alunos")  # students without their events would be published as complete
    facts = None
    if not gold_blocked:
        try:
            facts = gold_star_schema(lake, codes, recorder)
        except Exception:
            recorder.append_to(lake)
            raise
    recorder.append_to(lake)
    failures = recorder.failed()
    if gold_blocked or failures:
        detail = ", ".join(sorted(failures))
        skipped = " Gold was not written." if gold_blocked else ""
        raise StageFailed(f"tables failed: {detail}.{skipped}")
    return facts
