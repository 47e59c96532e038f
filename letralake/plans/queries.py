"""Entry points: each function takes a session and a folder of source tables.

A folder holds one `<name>.parquet` per table (alunos, eventos_alunos,
municipios, codigo_uf, codigo_rede, codigo_presenca, codigo_alfabetizado,
codigo_preenchimento and the three meta_alfabetizacao_* target tables).
Functions that publish tables write into a fresh lakehouse under the shared
folder named by `spark.checkpoint.dir` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letralake.functions.events import EVENT_FIELDS
from letralake.functions.text import strip
from letralake.operators import analysis
from letralake.operators.clean import classify_by_cutoff as add_cutoff_flag
from letralake.operators.clean import drop_duplicate_rows as dedupe
from letralake.operators.clean import filter_complete_keys as keep_complete
from letralake.operators.clean import limit_rows as cap_rows
from letralake.operators.clean import nan_to_null, standard_names
from letralake.operators.clean import strip_strings as strip_all
from letralake.operators.literacy import (
    FACT_KEYS,
    SILVER_STUDENT_COLUMNS,
    clean_rows,
    decode_students,
    events_as_students,
    latest_results,
    parse_events,
    silver_municipalities,
    silver_students,
)
from letralake.operators.literacy import union_batch_stream as stack_batch_stream
from letralake.functions.numbers import whole_number
from letralake.operators.lookup import lookup_join as left_lookup
from letralake.operators.lookup import repeated_keys
from letralake.operators.star import DIMENSIONS, GRAINS, MUNICIPAL, NATIONAL, STATE, TARGET_TABLE_OF, Facts, network_totals, sort_dimension, target_conflicts
from letralake.plans import jobs
from letralake.plans.model import LiteracyModel
from letralake.session import workspace
from letralake.sources.lake import BRONZE, GOLD_DIMENSIONS, GOLD_FACTS, METRICS, SILVER, Lake
from letralake.sources.tables import SOURCE_TABLES, TARGET_TABLES, read_table, table_path

# Cutoff score of the literacy scale: a score at or above it is literate.
LITERACY_CUTOFF = 743.0

# The eleven tables of the literacy lakehouse, in the order they are profiled.
PROJECT_TABLES = [
    "alunos",
    "eventos_alunos",
    "municipios",
    "codigo_uf",
    "codigo_rede",
    "codigo_presenca",
    "codigo_preenchimento",
    "codigo_alfabetizado",
    "meta_alfabetizacao_municipio",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_brasil",
]


def _model(spark: SparkSession, folder: str) -> LiteracyModel:
    return LiteracyModel(spark, folder)


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(spark, workspace(spark, name))


def _reader(spark: SparkSession, folder: str):
    return lambda name: read_table(spark, folder, name)


# --------------------------------------------------------------------------- Silver


def silver_transform_students(spark: SparkSession, folder: str) -> DataFrame:
    """Batch students cleaned, de-duplicated and decoded, written as Silver `alunos`."""
    m = _model(spark, folder)
    lake = _lake(spark, "silver_transform_students")
    lake.write(silver_students(m.table("alunos"), m.codes).select(*SILVER_STUDENT_COLUMNS), SILVER, "alunos", ["ano"])
    return jobs.read_silver_students(lake)


def _stacked_targets(frames: dict[str, DataFrame]) -> DataFrame:
    places = {"meta_alfabetizacao_municipio": "id_municipio", "meta_alfabetizacao_uf": "sigla_uf", "meta_alfabetizacao_brasil": None}
    grains = {"meta_alfabetizacao_municipio": MUNICIPAL.name, "meta_alfabetizacao_uf": STATE.name, "meta_alfabetizacao_brasil": NATIONAL.name}
    out = None
    for name, df in frames.items():
        meta_cols = [c for c in df.columns if c.startswith("meta_alfabetizacao_")]
        place = F.col(places[name]) if places[name] else F.lit(None).cast("string")
        part = df.select(F.lit(grains[name]).alias("grain"), "ano", place.alias("place"), "Rede", "ID_Rede", *meta_cols)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def silver_transform_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The three target tables cleaned, with network codes, stacked by grain."""
    m = _model(spark, folder)
    lake = _lake(spark, "silver_transform_targets")
    for name in TARGET_TABLES:
        lake.write(m.silver_target(name), SILVER, name)
    return _stacked_targets({name: lake.read(SILVER, name) for name in TARGET_TABLES})


def silver_transform_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities cleaned, each with the details of its state."""
    m = _model(spark, folder)
    lake = _lake(spark, "silver_transform_municipalities")
    _, states, enriched = silver_municipalities(m.table("municipios"), m.table("codigo_uf"))
    lake.write(states, SILVER, "codigo_uf")
    lake.write(enriched, SILVER, "municipios")
    return lake.read(SILVER, "municipios")


# --------------------------------------------------------------------------- Gold


def _publish_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    m = _model(spark, folder)
    lake = _lake(spark, name)
    columns, _ = DIMENSIONS[name]
    lake.write(m.groups.select(*columns).distinct(), GOLD_DIMENSIONS, name)
    return sort_dimension(lake.read(GOLD_DIMENSIONS, name), name)


def dim_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (id_municipio, Municipio, UF) among Silver students, by name, nulls last."""
    return _publish_dimension(spark, folder, "dim_municipio")


def dim_network(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (ID_Rede, Rede) among Silver students, by id, nulls last."""
    return _publish_dimension(spark, folder, "dim_rede")


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct assessment years among Silver students, ascending, nulls last."""
    return _publish_dimension(spark, folder, "dim_tempo")


def dim_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct state abbreviations among Silver students, ascending, nulls last."""
    return _publish_dimension(spark, folder, "dim_uf")


# --------------------------------------------------------------------------- analyses


def literacy_trend_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.literacy_trend(_model(spark, folder).rates.municipal)


def target_attainment_municipal(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.target_attainment(_model(spark, folder).facts.municipal)


def worst_gap_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.worst_gaps(analysis.target_attainment(m.facts.municipal), m.table("municipios"), top=5)


def state_rate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.state_ranking(_model(spark, folder).rates.state)


def weighted_literacy_rate(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.weighted_literacy(analysis.kept_by_fact_rules(m.silver), m.codes.alfabetizado.label_of(1))


def school_literacy_rates(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.school_rates(analysis.kept_by_fact_rules(m.silver), m.codes.alfabetizado.label_of(1))


def proficiency_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.score_percentiles(analysis.kept_by_fact_rules(_model(spark, folder).silver))


def flag_cutoff_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.flag_mismatches(m.silver, m.codes.alfabetizado, LITERACY_CUTOFF)


def repeated_student_ids(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.repeated_students(_model(spark, folder).silver)


def silver_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.validation_report(_model(spark, folder).silver)


def orphan_municipality_codes(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.orphan_codes(m.student_input, m.table("municipios"))


def project_rate_2030(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.project_to_year(m.rates.municipal, m.silver_target("meta_alfabetizacao_municipio"), 2030)


def literacy_gap_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each state and network gains on its literacy target from one assessed year to the next."""
    return analysis.gap_trend(_model(spark, folder).facts.state)


def school_attendance_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Schools with far lower attendance than their municipality, where absence distorts the literacy rate."""
    m = _model(spark, folder)
    return analysis.attendance_outliers(analysis.kept_by_fact_rules(m.silver), m.codes)


def score_inequality_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a state's unequal scores arise between municipalities, between their schools, or inside schools."""
    return analysis.score_inequality(analysis.kept_by_fact_rules(_model(spark, folder).silver))


def state_rate_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each state's literacy rate was revised, month by month, as late results arrived."""
    from letralake.streaming.events import utc_day

    m = _model(spark, folder)
    events = parse_events(m.table("eventos_alunos"), keep=("recebido_em",))
    events = events.withColumn("month", F.trunc(utc_day("recebido_em"), "month"))
    batch = m.table("alunos").withColumn("month", F.lit(None).cast("date"))
    stacked = nan_to_null(strip_all(stack_batch_stream(batch, events_as_students(events, m.codes.rede, keep=("month",)))))
    # A student row counts from its first arrival; rows of the batch were there from the start.
    first = F.when(F.count("month") == F.count("*"), F.min("month")).alias("month")
    return analysis.rate_revisions(decode_students(stacked.groupBy(*EVENT_FIELDS).agg(first), m.codes), m.codes)


def apply_result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Silver students in which a newly arrived result replaces the student's earlier ones of that year."""
    from letralake.streaming.events import event_table_stream, land_arrivals

    m = _model(spark, folder)
    lake = _lake(spark, "apply_result_corrections")
    path = f"{lake.root}/bronze/chegadas"
    land_arrivals(event_table_stream(spark, table_path(folder, "eventos_alunos")), path, f"{lake.root}/_checkpoints/chegadas")
    latest = latest_results(m.table("alunos"), spark.read.parquet(path), m.codes.rede)
    lake.write(silver_students(latest, m.codes).select(*SILVER_STUDENT_COLUMNS), SILVER, "alunos_corrigidos", ["ano"])
    return lake.read(SILVER, "alunos_corrigidos", jobs.SILVER_STUDENT_SCHEMA)


def reconcile_fact_grains(spark: SparkSession, folder: str) -> DataFrame:
    f = _model(spark, folder).rates
    return analysis.reconcile_grains(f.municipal, f.state, f.national)


def target_coverage(spark: SparkSession, folder: str) -> DataFrame:
    f = _model(spark, folder).facts
    return analysis.target_coverage(f.municipal, f.state, f.national)


def unpivot_targets(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return analysis.unpivot_targets(_stacked_targets({n: m.silver_target(n) for n in TARGET_TABLES}))


def count_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    events = m.parsed_events.where(~F.col("corrupt"))
    return analysis.key_overlap(events, m.table("alunos"))


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event files whose content is not one complete JSON object, kept with their raw text."""
    from letralake.functions.events import is_single_json_object

    events = _model(spark, folder).table("eventos_alunos")
    return events.where(~is_single_json_object(F.col("conteudo"))).select("arquivo", "recebido_em", "conteudo")


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows plus parsable events against Silver rows, and the rows de-duplication removed."""
    m = _model(spark, folder)
    stacked = m.student_input
    batch_rows = m.table("alunos").agg(F.count(F.lit(1)).alias("batch_rows"))
    events = m.parsed_events.agg(
        F.count_if(~F.col("corrupt")).alias("stream_rows"), F.count_if(F.col("corrupt")).alias("corrupt_events")
    )
    cleaned = clean_rows(stacked)
    silver_rows = m.silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    deduped = cleaned.agg(F.count(F.lit(1)).alias("distinct_rows"))
    # Four one-row aggregates stacked into one frame, then folded into a single row.
    stacked_counts = batch_rows
    for side in [events, silver_rows, deduped]:
        stacked_counts = stacked_counts.unionByName(side, allowMissingColumns=True)
    totals = stacked_counts.agg(*[F.max(c).alias(c) for c in ["batch_rows", "stream_rows", "corrupt_events", "silver_rows", "distinct_rows"]])
    removed = F.col("batch_rows") + F.col("stream_rows") - F.col("silver_rows")
    dedupe_removed = F.col("batch_rows") + F.col("stream_rows") - F.col("distinct_rows")
    return totals.select(
        F.col("batch_rows").cast("bigint"),
        F.col("stream_rows").cast("bigint"),
        F.col("corrupt_events").cast("bigint"),
        F.col("silver_rows").cast("bigint"),
        removed.cast("bigint").alias("removed_duplicates"),
        ((removed >= 0) & (removed == dedupe_removed)).alias("balanced"),
    )


# --------------------------------------------------------------------------- single operators


def scan_json_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each event document parsed into typed columns, with a corrupt flag."""
    return _model(spark, folder).parsed_events


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Original and standardized column names of every table; fails on collisions."""
    rows = []
    for name in PROJECT_TABLES:
        columns = read_table(spark, folder, name).columns
        for position, (original, standard) in enumerate(zip(columns, standard_names(columns)), start=1):
            rows.append((name, position, original, standard))
    schema = "table_name string, position int, original_name string, standard_name string"
    return spark.createDataFrame(rows, schema)


def strip_strings(spark: SparkSession, folder: str) -> DataFrame:
    return strip_all(read_table(spark, folder, "alunos"))


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe(read_table(spark, folder, "alunos"))


def coerce_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored network code with its whole-number reading and how many rows hold it."""
    values = read_table(spark, folder, "alunos").groupBy("rede").agg(F.count(F.lit(1)).alias("rows"))
    return values.select("rede", whole_number(F.col("rede")).alias("code"), F.col("rows").cast("bigint"))


def classify_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    students = read_table(spark, folder, "alunos")
    return add_cutoff_flag(students, "proficiencia", LITERACY_CUTOFF, "literate").select(
        "proficiencia", "alfabetizado", "literate"
    )


def filter_complete_keys(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return keep_complete(silver_students(m.table("alunos"), m.codes).select(*SILVER_STUDENT_COLUMNS), FACT_KEYS)


def union_batch_stream(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return stack_batch_stream(m.table("alunos"), m.event_students, tag="source")


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cap_rows(read_table(spark, folder, "alunos"), 100)


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Raw students with Municipio and UF of the municipality whose code, as text, equals the stored code."""
    municipios = read_table(spark, folder, "municipios").select(
        F.col("municipio_id").cast("string").alias("key"), "Municipio", "UF"
    )
    return left_lookup(read_table(spark, folder, "alunos"), municipios, F.col("id_municipio"), "key",
                       {"Municipio": "Municipio", "UF": "UF"})


# Tables that must be unique on a key, with that key, as stored.
UNIQUE_KEYS = {
    "municipios": ["municipio_id"],
    "codigo_uf": ["sigla"],
    "codigo_rede": ["ID_tipo_rde"],
    "codigo_presenca": ["ID_presenca"],
    "codigo_preenchimento": ["id_preenchimento"],
    "codigo_alfabetizado": ["id_alfabetizado"],
    "meta_alfabetizacao_municipio": ["ano", "id_municipio", "rede"],
    "meta_alfabetizacao_uf": ["ano", "sigla_uf", "rede"],
    "meta_alfabetizacao_brasil": ["ano", "rede"],
}


def _decoded_values(spark: SparkSession, folder: str, column: str, code_table: str, key: str, label: str) -> DataFrame:
    values = read_table(spark, folder, "alunos").groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    codes = read_table(spark, folder, code_table)
    return left_lookup(values, codes, whole_number(F.col(column)), key, {label: "label"}).select(column, "label", "rows")


def _telling_case_apart(spark: SparkSession) -> SparkSession:
    """A session of the same application in which `rede` and `Rede` are two columns, also when written."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def decode_network(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored network code with the network id and label it decodes to, and its row count."""
    spark = _telling_case_apart(spark)
    values = read_table(spark, folder, "alunos").groupBy("rede").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    codes = read_table(spark, folder, "codigo_rede")
    decoded = left_lookup(values, codes, whole_number(F.col("rede")), "ID_tipo_rde",
                          {"ID_tipo_rde": "ID_Rede", "Rede": "__label"})
    # `rede` and `Rede` differ only in case, so the label keeps a private name until the last step.
    return decoded.select("rede", "ID_Rede", F.col("__label").alias("Rede"), "rows")


def decode_attendance(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_values(spark, folder, "presenca", "codigo_presenca", "ID_presenca", "Descricao")


def decode_literacy(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_values(spark, folder, "alfabetizado", "codigo_alfabetizado", "id_alfabetizado", "descricao")


def decode_completion(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_values(spark, folder, "preenchimento_caderno", "codigo_preenchimento", "id_preenchimento", "descricao")


def enrich_state(spark: SparkSession, folder: str) -> DataFrame:
    targets = read_table(spark, folder, "meta_alfabetizacao_uf")
    values = targets.select(strip(F.col("sigla_uf")).alias("sigla_uf")).groupBy("sigla_uf").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    states = read_table(spark, folder, "codigo_uf")
    return left_lookup(values, states, F.col("sigla_uf"), "sigla",
                       {"id_uf": "id_uf", "sigla": "UF", "nome": "Nome_UF", "regiao": "regiao"}).select(
        "sigla_uf", "id_uf", "UF", "Nome_UF", "regiao", "rows")


def enrich_municipality(spark: SparkSession, folder: str) -> DataFrame:
    students = read_table(spark, folder, "alunos")
    values = students.select(strip(F.col("id_municipio")).alias("id_municipio")).groupBy("id_municipio").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    municipios = read_table(spark, folder, "municipios").select(
        F.col("municipio_id").cast("string").alias("key"), strip(F.col("Municipio")).alias("Municipio"), strip(F.col("UF")).alias("UF")
    )
    return left_lookup(values, municipios, F.col("id_municipio"), "key", {"Municipio": "Municipio", "UF": "UF"}).select(
        "id_municipio", "Municipio", "UF", "rows")


# --------------------------------------------------------------------------- profiling


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in PROJECT_TABLES}


# --------------------------------------------------------------------------- I/O and runs


def ingest_parquet_uri(spark: SparkSession, folder: str) -> DataFrame:
    """The municipal target file copied into Bronze under its file name, read back."""
    from letralake.sources.ingest import ingest_parquet_uri as ingest

    lake = _lake(spark, "ingest_parquet_uri")
    name = ingest(spark, table_path(folder, "meta_alfabetizacao_municipio"), lake)
    return lake.read(BRONZE, name)


def publish_partitioned_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver students written by (ano, UF); row counts per partition, read back."""
    m = _model(spark, folder)
    lake = _lake(spark, "publish_partitioned_silver")
    silver = silver_students(m.table("alunos"), m.codes).select(*SILVER_STUDENT_COLUMNS)
    lake.write(silver, SILVER, "alunos_por_ano_uf", partition_by=["ano", "UF"], replace_partitions_only=True)
    back = spark.read.schema(jobs.SILVER_STUDENT_SCHEMA).parquet(lake.path(SILVER, "alunos_por_ano_uf"))
    return back.groupBy("ano", "UF").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))



# --------------------------------------------------------------------------- streams over the event table


def stream_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live counts of distinct streamed events per (ano, id_municipio, rede), as of the last trigger."""
    from letralake.streaming.events import event_table_stream, run_to_table, running_counts

    lake = _lake(spark, "stream_running_counts")
    # Every event seen stays in the state, so it is kept on disk; the caller's session stays as it is.
    spark = spark.newSession()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    path = f"{lake.root}/gold/live/contagem_eventos"
    run_to_table(running_counts(event_table_stream(spark, table_path(folder, "eventos_alunos"))), path,
                 f"{lake.root}/_checkpoints/contagem_eventos")
    return spark.read.parquet(path).select(
        "ano", "id_municipio", "rede", *[F.col(c).cast("bigint") for c in ["events", "present", "literate"]]
    )


def event_arrivals_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: files, bad files and first arrivals of events, from the landed event stream."""
    from letralake.streaming.events import arrivals_per_day, event_table_stream, land_arrivals

    lake = _lake(spark, "event_arrivals_per_day")
    path = f"{lake.root}/bronze/chegadas"
    land_arrivals(event_table_stream(spark, table_path(folder, "eventos_alunos")), path,
                  f"{lake.root}/_checkpoints/chegadas")
    return arrivals_per_day(spark.read.parquet(path))


# --------------------------------------------------------------------------- models


def regional_literacy_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, region and network: student counts summed over the region's states, rates recomputed."""
    from letralake.operators.lookup import check_reference_tables
    from letralake.operators.star import regional_rollup
    from letralake.sources.tables import read_code_table

    m = _model(spark, folder)
    states = check_reference_tables({"codigo_uf": (strip_all(read_code_table(spark, folder, "codigo_uf")), "sigla")})
    return regional_rollup(m.counts, states["codigo_uf"])
