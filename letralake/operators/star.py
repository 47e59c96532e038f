"""Gold star schema: literacy counts rolled up a geographic hierarchy, beside targets.

Counts are additive, so the state and national facts are sums of the finer
grain rather than new passes over student rows, and rates are recomputed from
the summed counts at each grain (never averaged).  Targets are joined last, on
already-aggregated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letralake.functions.numbers import percentage
from letralake.functions.text import strip
from letralake.operators.clean import filter_complete_keys
from letralake.operators.literacy import FACT_KEYS, CodeTables, target_year_columns
from letralake.operators.lookup import check_reference_tables

COUNTS = ["alunos_avaliados", "alunos_alfabetizados", "alunos_presentes", "provas_preenchidas"]
RATES = {
    "taxa_alfabetizacao": "alunos_alfabetizados",
    "taxa_presenca": "alunos_presentes",
    "taxa_preenchimento": "provas_preenchidas",
}
MEASURES = [*COUNTS, *RATES, "meta"]


@dataclass(frozen=True)
class Grain:
    """One level of the geographic hierarchy: its fact keys and target place column."""

    name: str
    keys: list[str]
    target_place: str | None  # column of the target table matched to the place key
    place: str | None  # place key in the fact


MUNICIPAL = Grain("municipio", ["ano", "id_municipio", "ID_Rede"], "id_municipio", "id_municipio")
STATE = Grain("uf", ["ano", "UF", "ID_Rede"], "sigla_uf", "UF")
NATIONAL = Grain("brasil", ["ano", "ID_Rede"], None, None)
GRAINS = (MUNICIPAL, STATE, NATIONAL)


def student_groups(silver: DataFrame, codes: CodeTables) -> DataFrame:
    """Student counts per (ano, id_municipio, Municipio, UF, ID_Rede, Rede), null keys included.

    A municipality's code decides its name.  `rows` counts every row of a group.  alunos_avaliados counts non-null
    student ids (absentees included, without distinct); the other counts take
    rows whose label equals the label of code 1, whatever the id.  The
    aggregate is algebraic, so a municipality holding a large share of all rows
    is combined map-side before the shuffle.  Groups with a null key are the
    rows the facts exclude (see complete_groups and excluded_rows).
    """

    def labelled(column: str, label: Column) -> Column:
        return F.count_if(F.col(column) == label)

    return silver.groupBy(*FACT_KEYS, "Municipio").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("id_aluno").alias("alunos_avaliados"),
        labelled("alfabetizado", codes.alfabetizado.label_of(1)).alias("alunos_alfabetizados"),
        labelled("presenca", codes.presenca.label_of(1)).alias("alunos_presentes"),
        labelled("preenchimento_caderno", codes.preenchimento.label_of(1)).alias("provas_preenchidas"),
    )


def complete_groups(groups: DataFrame) -> DataFrame:
    """Groups whose five keys are all present: the municipal counts of the facts."""
    return filter_complete_keys(groups, FACT_KEYS).drop("rows", "Municipio")


def excluded_rows(groups: DataFrame) -> DataFrame:
    """One row, `excluded_rows`: student rows left out of the facts for a missing key."""
    any_missing = F.lit(False)
    for k in FACT_KEYS:
        any_missing = any_missing | F.col(k).isNull()
    return groups.agg(F.coalesce(F.sum(F.when(any_missing, F.col("rows"))), F.lit(0)).cast("bigint").alias("excluded_rows"))


def municipal_counts(silver: DataFrame, codes: CodeTables) -> DataFrame:
    """Counts per (ano, id_municipio, UF, ID_Rede, Rede) over rows with all five keys."""
    return complete_groups(student_groups(silver, codes))


def rollup(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the four counts of a finer grain up to `keys`."""
    return counts.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])


def with_rates(counts: DataFrame) -> DataFrame:
    """Append the three percentage rates, recomputed from the counts."""
    return counts.select(
        "*", *[percentage(F.col(n), F.col("alunos_avaliados")).alias(rate) for rate, n in RATES.items()]
    )


def target_of_year(targets: DataFrame, year: Column | str = "ano") -> Column:
    """The value of the target column for `year`; null when there is no such column."""
    columns = target_year_columns(targets)
    if not columns:
        return F.lit(None).cast("double")
    entries = []
    for y, c in columns.items():
        entries += [F.lit(y).cast("bigint"), F.col(c).cast("double")]
    y = F.col(year) if isinstance(year, str) else year
    return F.try_element_at(F.create_map(*entries), y.cast("bigint"))


def _keyed_targets(grain: Grain, targets: DataFrame) -> DataFrame:
    """(fact keys..., least, most): the range of that year's values in a cleaned target table.

    Rows with a null key part can never match and are dropped.
    """
    place = [] if grain.target_place is None else [strip(F.col(grain.target_place)).alias(grain.place)]
    rows = targets.select(F.col("ano"), *place, F.col("ID_Rede"), target_of_year(targets).alias("meta"))
    return rows.dropna(how="any", subset=grain.keys).groupBy(*grain.keys).agg(F.min("meta").alias("least"), F.max("meta").alias("most"))


def targets_for(grain: Grain, targets: DataFrame) -> DataFrame:
    """(fact keys..., meta) from a cleaned target table; null where its rows disagree."""
    return _keyed_targets(grain, targets).select(*grain.keys, F.when(F.col("least") == F.col("most"), F.col("least")).alias("meta"))


def target_conflicts(grain: Grain, targets: DataFrame) -> DataFrame:
    """(grain, key, least, most): keys whose target rows hold different values for their year."""
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in grain.keys])
    return _keyed_targets(grain, targets).where("least != most").select(F.lit(grain.name).alias("grain"), key.alias("key"), "least", "most")


def attach_targets(facts: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join targets (unique on `keys`) onto aggregated fact rows."""
    return facts.join(targets, keys, "left")


def fact_table(counts: DataFrame, grain: Grain, targets: DataFrame | None) -> DataFrame:
    """Counts at `grain` with rates and that year's target, in the published layout."""
    facts = with_rates(counts.select(*grain.keys, *COUNTS))
    if targets is None:
        facts = facts.withColumn("meta", F.lit(None).cast("double"))
    else:
        facts = attach_targets(facts, targets, grain.keys)
    return facts.select(*grain.keys, *MEASURES)


@dataclass(frozen=True)
class Facts:
    municipal: DataFrame
    state: DataFrame
    national: DataFrame


TARGET_TABLE_OF = {
    MUNICIPAL.name: "meta_alfabetizacao_municipio",
    STATE.name: "meta_alfabetizacao_uf",
    NATIONAL.name: "meta_alfabetizacao_brasil",
}


def check_targets(targets: dict[str, DataFrame | None]) -> dict[str, DataFrame]:
    """Check cleaned target tables (by grain name) in one job: unique on (ano, place, ID_Rede).

    Two different rows sharing a complete key raise RepeatedKeyError naming the
    key (exact copies were already merged by cleaning).
    """
    grains = {g.name: g for g in GRAINS}
    tables = {}
    for name, df in targets.items():
        if df is None:
            continue
        g = grains[name]
        keys = ["ano", g.target_place, "ID_Rede"] if g.target_place else ["ano", "ID_Rede"]
        tables[TARGET_TABLE_OF[name]] = (df, keys)
    checked = check_reference_tables(tables) if tables else {}
    return {name: checked[TARGET_TABLE_OF[name]] for name, df in targets.items() if df is not None}


def build_facts(
    counts: DataFrame,
    municipal_targets: DataFrame | None,
    state_targets: DataFrame | None,
    national_targets: DataFrame | None,
) -> Facts:
    """The three facts from municipal counts (with UF) and cleaned target tables.

    Each fact reads its own targets only.  Where these disagree its `meta` is
    null; a build that must not go on then calls check_targets() first.
    """
    state_counts = rollup(counts, STATE.keys)
    national_counts = rollup(state_counts, NATIONAL.keys)

    def keyed(grain: Grain, targets: DataFrame | None) -> DataFrame | None:
        return None if targets is None else targets_for(grain, targets)

    return Facts(
        municipal=fact_table(counts, MUNICIPAL, keyed(MUNICIPAL, municipal_targets)),
        state=fact_table(state_counts, STATE, keyed(STATE, state_targets)),
        national=fact_table(national_counts, NATIONAL, keyed(NATIONAL, national_targets)),
    )


# --------------------------------------------------------------------------- dimensions

DIMENSIONS = {
    "dim_municipio": (["id_municipio", "Municipio", "UF"], "Municipio"),
    "dim_rede": (["ID_Rede", "Rede"], "ID_Rede"),
    "dim_tempo": (["ano"], "ano"),
    "dim_uf": (["UF"], "UF"),
}


def sort_dimension(members: DataFrame, name: str) -> DataFrame:
    columns, order = DIMENSIONS[name]
    return members.orderBy(F.asc_nulls_last(order), *[F.asc_nulls_last(c) for c in columns])


def dimensions(groups: DataFrame) -> dict[str, DataFrame]:
    """The four sorted dimensions from student_groups(), nulls being members too."""
    return {name: sort_dimension(groups.select(*columns).distinct(), name) for name, (columns, _) in DIMENSIONS.items()}


# Networks that stand for several others, with the codes that each covers.
NETWORK_TOTALS = {5: (2, 3, 5), 6: (1, 2, 3, 5, 6), 0: (0, 1, 2, 3, 4, 5, 6)}


def network_totals(facts: DataFrame, grain: Grain, targets: DataFrame) -> DataFrame:
    """Facts of one grain summed over the networks of each total, beside the targets set for that total."""
    totals = F.array(*[F.when(F.col("ID_Rede").isin(*covered), F.lit(total).cast("bigint")) for total, covered in NETWORK_TOTALS.items()])
    covered = facts.withColumn("ID_Rede", F.explode(F.array_compact(totals)))
    summed = fact_table(rollup(covered, grain.keys), grain, targets_for(grain, targets))
    place = F.col(grain.place) if grain.place else F.lit(None).cast("string")
    return summed.select(F.lit(grain.name).alias("grain"), "ano", place.alias("place"), "ID_Rede", *MEASURES)


def regional_rollup(counts: DataFrame, states: DataFrame) -> DataFrame:
    """Counts summed per (ano, regiao, ID_Rede) with rates recomputed from the sums.

    `counts` carry the state abbreviation UF; `states` (id_uf, sigla, nome,
    regiao) give each state its region, matched exactly.  States without a
    region fall under a null region rather than being dropped.
    """
    regions = states.select(F.col("sigla").alias("__sigla"), F.col("regiao"))
    placed = counts.join(regions, counts["UF"] == F.col("__sigla"), "left")
    return with_rates(rollup(placed, ["ano", "regiao", "ID_Rede"]))
