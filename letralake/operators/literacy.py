"""The literacy-assessment model: code tables, decoders and Silver transforms.

Silver follows one fixed order for every table: standardize column names,
strip text, turn NaN into null, drop rows equal in every column, and only then
decode codes with lookups.  Each lookup fires only when its column exists, so
the same transform serves students, targets and reference tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.functions.events import EVENT_FIELDS, parse_event
from letralake.functions.numbers import whole_number
from letralake.functions.text import strip
from letralake.operators.clean import drop_duplicate_rows, nan_to_null, standardize_names, strip_strings
from letralake.operators.lookup import assert_unique_keys, check_reference_tables, lookup_join

# Column order of the batch student table as delivered.
STUDENT_COLUMNS = [
    "ano",
    "id_municipio",
    "id_escola",
    "id_aluno",
    "caderno",
    "serie",
    "rede",
    "presenca",
    "preenchimento_caderno",
    "proficiencia",
    "peso_aluno",
    "alfabetizado",
]

# Column order of the Silver student table.
SILVER_STUDENT_COLUMNS = [
    "ano",
    "id_municipio",
    "id_escola",
    "id_aluno",
    "caderno",
    "serie",
    "presenca",
    "preenchimento_caderno",
    "proficiencia",
    "peso_aluno",
    "alfabetizado",
    "ID_Rede",
    "Rede",
    "Municipio",
    "UF",
]

# The five keys a student row needs to reach the facts.
FACT_KEYS = ["ano", "id_municipio", "UF", "ID_Rede", "Rede"]

TARGET_COLUMN = re.compile(r"^meta_alfabetizacao_(\d{4})$")


@dataclass(frozen=True)
class FlagCodes:
    """A 0/1 code table: its code column and its label column."""

    table: DataFrame
    key: str
    label: str

    def label_of(self, code: int) -> Column:
        """The label of `code` as a scalar subquery (null when the code is absent)."""
        return self.table.where(F.col(self.key) == code).select(F.max(F.col(self.label))).scalar()


@dataclass(frozen=True)
class CodeTables:
    """Reference tables used to decode student and target rows.

    Text columns are stripped on load; every table is checked to be unique on
    its key before it is used, so lookups never multiply rows.
    """

    rede: DataFrame  # ID_tipo_rde, Rede
    presenca: FlagCodes  # ID_presenca, Descricao
    alfabetizado: FlagCodes  # id_alfabetizado, descricao
    preenchimento: FlagCodes  # id_preenchimento, descricao
    municipios: DataFrame | None = None  # municipio_id, Municipio, UF
    uf: DataFrame | None = None  # id_uf, sigla, nome, regiao

    @classmethod
    def build(
        cls,
        rede: DataFrame,
        presenca: DataFrame,
        alfabetizado: DataFrame,
        preenchimento: DataFrame,
        municipios: DataFrame | None = None,
        uf: DataFrame | None = None,
        check: bool = True,
    ) -> "CodeTables":
        tables = {
            "codigo_rede": (strip_strings(rede), "ID_tipo_rde"),
            "codigo_presenca": (strip_strings(presenca), "ID_presenca"),
            "codigo_alfabetizado": (strip_strings(alfabetizado), "id_alfabetizado"),
            "codigo_preenchimento": (strip_strings(preenchimento), "id_preenchimento"),
        }
        if municipios is not None:
            tables["municipios"] = (strip_strings(municipios), "municipio_id")
        if uf is not None:
            tables["codigo_uf"] = (strip_strings(uf), "sigla")
        if check:
            checked = check_reference_tables(tables)
        else:
            checked = {name: df for name, (df, _) in tables.items()}
        return cls(
            rede=checked["codigo_rede"],
            presenca=FlagCodes(checked["codigo_presenca"], "ID_presenca", "Descricao"),
            alfabetizado=FlagCodes(checked["codigo_alfabetizado"], "id_alfabetizado", "descricao"),
            preenchimento=FlagCodes(checked["codigo_preenchimento"], "id_preenchimento", "descricao"),
            municipios=checked.get("municipios"),
            uf=checked.get("codigo_uf"),
        )


# --------------------------------------------------------------------------- decoders


def decode_network(df: DataFrame, rede: DataFrame, column: str = "rede") -> DataFrame:
    """Replace a network code column by ID_Rede and Rede from the network table.

    The code is read as a whole number; a miss loses the code (both outputs null).
    """
    return lookup_join(
        df,
        rede,
        whole_number(F.col(column)),
        "ID_tipo_rde",
        {"ID_tipo_rde": "ID_Rede", "Rede": "Rede"},
        drop=(column,),
    )


def encode_network(df: DataFrame, rede: DataFrame, column: str = "rede") -> DataFrame:
    """Rename a network label column to Rede (in place) and append its ID_Rede.

    The label must equal a code-table label exactly; case and accents count.
    """
    renamed = df.withColumnRenamed(column, "Rede")
    return lookup_join(renamed, rede, F.col("Rede"), "Rede", {"ID_tipo_rde": "ID_Rede"})


def decode_flag(df: DataFrame, column: str, codes: FlagCodes) -> DataFrame:
    """Replace a 0/1 code column by its label, in the same position."""
    return lookup_join(
        df, codes.table, whole_number(F.col(column)), codes.key, {}, replace={column: codes.label}
    )


def enrich_municipality(
    df: DataFrame, municipios: DataFrame, column: str = "id_municipio"
) -> DataFrame:
    """Append Municipio and UF of the municipality whose code, as text, equals `column`."""
    ref = municipios.select(
        F.col("municipio_id").cast("string").alias("municipio_key"),
        strip(F.col("Municipio")).alias("Municipio"),
        strip(F.col("UF")).alias("UF"),
    )
    return lookup_join(df, ref, F.col(column), "municipio_key", {"Municipio": "Municipio", "UF": "UF"})


def enrich_state(df: DataFrame, uf: DataFrame, column: str = "sigla_uf") -> DataFrame:
    """Replace a state abbreviation by id_uf, UF, Nome_UF and regiao (null on a miss)."""
    return lookup_join(
        df,
        uf,
        F.col(column),
        "sigla",
        {"id_uf": "id_uf", "sigla": "UF", "nome": "Nome_UF", "regiao": "regiao"},
        drop=(column,),
    )


# --------------------------------------------------------------------------- Silver


def clean_rows(df: DataFrame) -> DataFrame:
    """The cleaning common to every table: names, whitespace, NaN, exact duplicates."""
    return drop_duplicate_rows(nan_to_null(strip_strings(standardize_names(df))))


def silver_students(df: DataFrame, codes: CodeTables) -> DataFrame:
    """Clean, de-duplicate and decode student rows into the Silver student table.

    Rows are never dropped by decoding: a miss gives nulls.  Rows that become
    equal only after decoding stay separate.
    """
    return decode_students(clean_rows(df), codes)


def decode_students(df: DataFrame, codes: CodeTables) -> DataFrame:
    """Decode cleaned student rows; columns without a code table pass through."""
    if "rede" in df.columns:
        df = decode_network(df, codes.rede)
    if "presenca" in df.columns:
        df = decode_flag(df, "presenca", codes.presenca)
    if "alfabetizado" in df.columns:
        df = decode_flag(df, "alfabetizado", codes.alfabetizado)
    if "preenchimento_caderno" in df.columns:
        df = decode_flag(df, "preenchimento_caderno", codes.preenchimento)
    if "sigla_uf" in df.columns and codes.uf is not None:
        df = enrich_state(df, codes.uf)
    if "id_municipio" in df.columns and codes.municipios is not None:
        df = enrich_municipality(df, codes.municipios)
    return df


def silver_targets(df: DataFrame, rede: DataFrame) -> DataFrame:
    """Clean a target table and give each row the network code of its label."""
    df = clean_rows(df)
    return encode_network(df, rede) if "rede" in df.columns else df


def target_year_columns(df: DataFrame) -> dict[int, str]:
    """Map each target year to its column, from names like meta_alfabetizacao_2030."""
    years = {}
    for c in df.columns:
        m = TARGET_COLUMN.match(c)
        if m:
            years[int(m.group(1))] = c
    return dict(sorted(years.items()))


def silver_municipalities(municipios: DataFrame, uf: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean the municipality and state tables and attach state details.

    Returns (clean municipalities, clean states, municipalities with state).
    The state is matched on the stripped abbreviation exactly, case counting.
    """
    mun = clean_rows(municipios)
    states = clean_rows(uf)
    assert_unique_keys(states, ["sigla"], "codigo_uf")
    enriched = lookup_join(
        mun,
        states,
        F.col("uf"),
        "sigla",
        {"id_uf": "id_uf", "sigla": "uf", "nome": "nome_uf", "regiao": "regiao"},
        drop=("uf",),
    )
    return mun, states, enriched


# --------------------------------------------------------------------------- events


def parse_events(events: DataFrame, text: str = "conteudo", keep: tuple[str, ...] = ("arquivo",)) -> DataFrame:
    """One typed row per event document: `keep` columns, twelve fields and `corrupt`.

    The document is parsed into a struct that a generator hands on.  Filters on the
    fields stay above it, where a projection would repeat the parsing for each.
    """
    structured = events.select(*[F.col(k) for k in keep], F.explode(F.array(parse_event(F.col(text)))).alias("__event"))
    return structured.select(
        *[F.col(k) for k in keep],
        *[F.col("__event")[name].alias(name) for name in EVENT_FIELDS],
        F.col("__event").isNull().alias("corrupt"),
    )


def events_as_students(parsed: DataFrame, rede: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsable events in the batch student layout, network labels turned into codes.

    A label that equals a network label exactly after stripping becomes that
    code's digits; any other value is kept as parsed.  Corrupt events are left out.
    The columns in `keep` follow the student's.
    """
    good = parsed.where(~F.col("corrupt")).select(*EVENT_FIELDS, *keep)
    return lookup_join(
        good,
        rede.select(F.col("Rede"), F.col("ID_tipo_rde").cast("string").alias("code_text")),
        strip(F.col("rede")),
        "Rede",
        {"code_text": "__code_text"},
    ).select(
        *[F.coalesce(F.col("__code_text"), F.col("rede")).alias("rede") if c == "rede" else F.col(c) for c in [*EVENT_FIELDS, *keep]]
    )


def latest_results(batch: DataFrame, events: DataFrame, rede: DataFrame) -> DataFrame:
    """Batch students and events, with only the last event where a student has any in a year.

    `events` are parsed, with `arquivo` and `recebido_em`.  A student is known by
    `ano` and the stripped `id_aluno`; rows without them replace nothing and stay.
    """
    student = F.nullif(strip(F.col("id_aluno")), F.lit(""))
    good = events.where(~F.col("corrupt")).withColumn("student", student)
    known = F.col("ano").isNotNull() & F.col("student").isNotNull()
    newest = F.max_by(F.struct(*EVENT_FIELDS), F.struct("recebido_em", "arquivo"))
    last = good.where(known).groupBy("ano", "student").agg(newest.alias("last"))
    stay = last.select("last.*").unionByName(good.where(~known).select(*EVENT_FIELDS))
    replaced = last.select(F.col("ano").alias("event_ano"), "student")
    kept = batch.join(replaced, (F.col("ano") == F.col("event_ano")) & (student == F.col("student")), "left_anti")
    return union_batch_stream(kept, events_as_students(stay.withColumn("corrupt", F.lit(False)), rede))


def union_batch_stream(batch: DataFrame, events: DataFrame, tag: str | None = None) -> DataFrame:
    """Stack batch rows and event rows by column name; a column one side lacks is null.

    Both sides are first cast to the batch column types where names match, so
    the union never widens a type silently.  With `tag`, a column of that name
    tells 'batch' from 'stream' rows.
    """
    types = {f.name: f.dataType for f in batch.schema.fields}
    events = events.select(
        *[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in events.columns]
    )
    if tag:
        batch = batch.withColumn(tag, F.lit("batch"))
        events = events.withColumn(tag, F.lit("stream"))
    return batch.unionByName(events, allowMissingColumns=True)
