"""Analyses over Silver students and the Gold facts.

Every function takes DataFrames and returns a DataFrame.  Student-level
analyses aggregate with algebraic or sketch aggregates (counts, sums,
percentile and distinct-count sketches), which Spark combines map-side, so a
municipality or state holding a large share of students does not put its rows
into one task.  Window functions run only over the small fact tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letralake.functions.numbers import nan_to_null, percentage, round_half_even
from letralake.functions.text import strip
from letralake.operators.literacy import FACT_KEYS, CodeTables, FlagCodes, target_year_columns
from letralake.operators.star import COUNTS, NATIONAL, STATE
from letralake.session import stored


def kept_by_fact_rules(silver: DataFrame) -> DataFrame:
    """Silver rows carrying all five fact keys."""
    return silver.dropna(how="any", subset=FACT_KEYS)


# --------------------------------------------------------------------------- over the facts


def literacy_trend(fact_municipal: DataFrame) -> DataFrame:
    """Each municipal fact row with the previous assessed year's rate and the change.

    Years without a fact row are skipped: the previous year is the largest
    earlier year that has a row for the same municipality and network.
    """
    w = Window.partitionBy("id_municipio", "ID_Rede").orderBy("ano")
    prev_ano = F.lag("ano").over(w)
    prev_rate = F.lag("taxa_alfabetizacao").over(w)
    return fact_municipal.select(
        "id_municipio",
        "ID_Rede",
        "ano",
        "taxa_alfabetizacao",
        prev_ano.alias("previous_ano"),
        (F.col("taxa_alfabetizacao") - prev_rate).alias("change_pp"),
    )


def target_attainment(fact_municipal: DataFrame) -> DataFrame:
    """Municipal rows with both a rate and a target: the gap in points and whether it is met."""
    gap = F.col("taxa_alfabetizacao") - F.col("meta")
    return fact_municipal.where(F.col("taxa_alfabetizacao").isNotNull() & F.col("meta").isNotNull()).select(
        "ano", "id_municipio", "ID_Rede", "taxa_alfabetizacao", "meta", gap.alias("gap"), (gap >= 0).alias("met")
    )


def worst_gaps(attainment: DataFrame, municipios: DataFrame, top: int = 5) -> DataFrame:
    """Per (ano, UF), the `top` municipality-network pairs furthest below target.

    Ties on the gap are broken by id_municipio, then ID_Rede.
    """
    places = municipios.select(
        F.col("municipio_id").cast("string").alias("id_municipio"), strip(F.col("UF")).alias("UF")
    )
    with_uf = attainment.join(places, "id_municipio", "left")
    w = Window.partitionBy("ano", "UF").orderBy(F.col("gap").asc(), F.col("id_municipio").asc(), F.col("ID_Rede").asc())
    ranked = with_uf.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "ano", "UF", F.col("rank").cast("int"), "id_municipio", "ID_Rede", "gap"
    )


def state_ranking(fact_state: DataFrame) -> DataFrame:
    """States ranked by literacy rate within (ano, ID_Rede); ties share a rank, gaps follow."""
    w = Window.partitionBy("ano", "ID_Rede").orderBy(F.col("taxa_alfabetizacao").desc())
    return fact_state.where(F.col("taxa_alfabetizacao").isNotNull()).select(
        "ano", "ID_Rede", "UF", "taxa_alfabetizacao", F.rank().over(w).cast("int").alias("rank")
    )


def reconcile_grains(municipal: DataFrame, state: DataFrame, national: DataFrame) -> DataFrame:
    """Per (ano, ID_Rede, measure) of the national fact: sums at each grain and whether they agree."""

    def long_form(df: DataFrame, value: str) -> DataFrame:
        summed = df.groupBy(*NATIONAL.keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])
        return summed.unpivot(NATIONAL.keys, COUNTS, "measure", value)

    keys = [*NATIONAL.keys, "measure"]
    nat = national.select(*NATIONAL.keys, *COUNTS).unpivot(NATIONAL.keys, COUNTS, "measure", "national")
    joined = nat.join(long_form(municipal, "municipal_sum"), keys, "left").join(long_form(state, "state_sum"), keys, "left")
    agree = F.coalesce(
        (F.col("municipal_sum") == F.col("national")) & (F.col("state_sum") == F.col("national")), F.lit(False)
    )
    return joined.select(
        *keys,
        F.col("municipal_sum").cast("bigint"),
        F.col("state_sum").cast("bigint"),
        F.col("national").cast("bigint"),
        agree.alias("agree"),
    )


def target_coverage(municipal: DataFrame, state: DataFrame, national: DataFrame) -> DataFrame:
    """Per grain and year: fact rows, rows with a target, and targets without a measured rate."""

    def per_year(df: DataFrame, grain: str) -> DataFrame:
        return df.groupBy("ano").agg(
            F.lit(grain).alias("grain"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.count("meta").alias("with_target"),
            F.count_if(F.col("meta").isNotNull() & F.col("taxa_alfabetizacao").isNull()).alias("target_without_rate"),
        )

    parts = [per_year(municipal, "municipio"), per_year(state, STATE.name), per_year(national, NATIONAL.name)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "grain", "ano", *[F.col(c).cast("bigint") for c in ["fact_rows", "with_target", "target_without_rate"]]
    )


def latest_targets(municipal_targets: DataFrame, year: int) -> DataFrame:
    """(id_municipio, ID_Rede, meta_<year>): the target for `year` in the newest table rows of a place; null where these disagree."""
    column = target_year_columns(municipal_targets).get(year)
    target = F.col(column) if column else F.lit(None).cast("double")
    return (
        municipal_targets.where(F.col("id_municipio").isNotNull() & F.col("ID_Rede").isNotNull() & F.col("ano").isNotNull())
        .groupBy("id_municipio", "ID_Rede", "ano")
        .agg(F.when(F.min(target) == F.max(target), F.min(target)).alias("target"))
        .groupBy("id_municipio", "ID_Rede")
        .agg(F.max_by("target", "ano").alias(f"meta_{year}"))
    )


def project_to_year(fact_municipal: DataFrame, municipal_targets: DataFrame, year: int = 2030) -> DataFrame:
    """Straight-line projection of each municipality-network rate to `year`.

    Least squares over the rows with a rate; places with fewer than two years
    are left out.  The slope is covar_pop / var_pop, computed by Spark's
    numerically stable one-pass aggregates, and the projection is taken from
    the mean point so large year values do not cancel precision away.
    """
    points = fact_municipal.where(F.col("taxa_alfabetizacao").isNotNull())
    x = F.col("ano").cast("double")
    y = F.col("taxa_alfabetizacao")
    fitted = (
        points.groupBy("id_municipio", "ID_Rede")
        .agg(
            F.count_distinct("ano").alias("years"),
            F.covar_pop(x, y).alias("cov"),
            F.var_pop(x).alias("var"),
            F.avg(x).alias("mx"),
            F.avg(y).alias("my"),
        )
        .where(F.col("years") >= 2)
    )
    slope = F.col("cov") / F.col("var")
    fitted = fitted.select(
        "id_municipio",
        "ID_Rede",
        F.col("years").cast("bigint"),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        (F.col("my") + slope * (F.lit(float(year)) - F.col("mx"))).alias(f"projected_{year}"),
    )
    latest = latest_targets(municipal_targets, year)
    out = fitted.join(latest, ["id_municipio", "ID_Rede"], "left")
    return out.withColumn("at_risk", F.col(f"projected_{year}") < F.col(f"meta_{year}"))


def gap_trend(fact_state: DataFrame) -> DataFrame:
    """Per state fact row: the gap between rate and target, and its change since the year assessed before."""
    before = Window.partitionBy("UF", "ID_Rede").orderBy("ano")
    gap = F.col("taxa_alfabetizacao") - F.col("meta")
    rows = fact_state.select("ano", "UF", "ID_Rede", "taxa_alfabetizacao", "meta", gap.alias("gap"))
    rows = rows.withColumns({"previous_ano": F.lag("ano").over(before), "change": F.col("gap") - F.lag("gap").over(before)})
    columns = ["ano", "UF", "ID_Rede", "taxa_alfabetizacao", "meta"]
    return rows.select(*columns, round_half_even(F.col("gap")).alias("gap"), "previous_ano", round_half_even(F.col("change")).alias("gap_change"))


# --------------------------------------------------------------------------- over Silver students


def attendance_outliers(kept: DataFrame, codes: CodeTables, least_gap: float = 10.0) -> DataFrame:
    """Schools whose attendance rate lies `least_gap` points or more below their municipality's.

    Students are counted once per school; a municipality's rate comes from the
    sums of its schools, students without a school included.
    """
    schools = kept.groupBy("ano", "id_municipio", F.nullif("id_escola", F.lit("")).alias("id_escola")).agg(
        F.count("id_aluno").alias("alunos_avaliados"),
        F.count_if(F.col("presenca") == codes.presenca.label_of(1)).alias("alunos_presentes"),
        F.count_if(F.col("alfabetizado") == codes.alfabetizado.label_of(1)).alias("alunos_alfabetizados"),
    )
    places = schools.groupBy("ano", "id_municipio").agg(percentage(F.sum("alunos_presentes"), F.sum("alunos_avaliados")).alias("taxa_presenca_municipio"))
    rated = schools.where(F.col("id_escola").isNotNull()).join(places, ["ano", "id_municipio"])
    rated = rated.withColumn("taxa_presenca", percentage("alunos_presentes", "alunos_avaliados"))
    rated = rated.withColumn("gap", round_half_even(F.col("taxa_presenca") - F.col("taxa_presenca_municipio")))
    return rated.where(F.col("gap") <= -least_gap).select(
        "ano", "id_municipio", "id_escola", "alunos_avaliados", "alunos_presentes", "alunos_alfabetizados",
        "taxa_presenca", "taxa_presenca_municipio", "gap",
        percentage("alunos_alfabetizados", "alunos_avaliados").alias("taxa_alfabetizacao"),
        percentage("alunos_alfabetizados", "alunos_presentes").alias("taxa_alfabetizacao_presentes"),
    )


def score_inequality(kept: DataFrame) -> DataFrame:
    """Per year and state: score variance between municipalities, between their schools, and inside schools.

    Each level is a small aggregate of the one below, so students are read once.
    """
    scored = kept.where(F.abs("proficiencia") < float("inf"))  # neither null, NaN nor infinite
    schools = scored.groupBy("ano", "UF", "id_municipio", "id_escola").agg(
        F.count("*").alias("n"), F.avg("proficiencia").alias("mean"), F.var_pop("proficiencia").alias("within")
    )

    def level(rows: DataFrame, keys: list[str], name: str, *below: str) -> DataFrame:
        """Combine rows of n and mean by key; `name` is how far their means lie apart."""
        whole = Window.partitionBy(*keys)
        centred = rows.withColumn("centre", F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole))
        apart = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("centre"), 2)) / F.sum("n")
        carried = [(F.sum(F.col("n") * F.col(b)) / F.sum("n")).alias(b) for b in below]
        return centred.groupBy(*keys).agg(apart.alias(name), *carried, F.first("centre").alias("mean"), F.sum("n").alias("n"))

    places = level(schools, ["ano", "UF", "id_municipio"], "schools", "within")
    states = level(places, ["ano", "UF"], "municipalities", "schools", "within")
    parts = {
        "mean_score": F.col("mean"), "total_variance": F.col("municipalities") + F.col("schools") + F.col("within"),
        "between_municipalities": F.col("municipalities"), "between_schools": F.col("schools"), "within_schools": F.col("within"),
    }
    return states.select("ano", "UF", F.col("n").alias("students"), *[round_half_even(value, 4).alias(name) for name, value in parts.items()])


def rate_revisions(arrived: DataFrame, codes: CodeTables) -> DataFrame:
    """Per month, year, state and network: how newly arrived results changed the literacy rate.

    `arrived` holds distinct decoded students with `month`, the first day of the
    month that each came in; null for those that were there from the start.
    """
    keys = ["ano", "UF", "ID_Rede"]
    added = kept_by_fact_rules(arrived).groupBy("month", *keys).agg(
        F.count("id_aluno").alias("assessed"), F.count_if(F.col("alfabetizado") == codes.alfabetizado.label_of(1)).alias("literate")
    )
    so_far = Window.partitionBy(*keys).orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    rows = added.withColumns({"alunos_avaliados": F.sum("assessed").over(so_far), "alunos_alfabetizados": F.sum("literate").over(so_far)})
    rows = rows.withColumn("taxa_alfabetizacao", percentage("alunos_alfabetizados", "alunos_avaliados"))
    before = percentage(F.col("alunos_alfabetizados") - F.col("literate"), F.col("alunos_avaliados") - F.col("assessed"))
    rows = rows.where("month is not null and (assessed > 0 or literate > 0)").withColumn("previous_taxa", before)
    change = round_half_even(F.col("taxa_alfabetizacao") - F.col("previous_taxa")).alias("change_pp")
    return rows.select("month", *keys, "alunos_avaliados", "alunos_alfabetizados", "taxa_alfabetizacao", "previous_taxa", change)


def weighted_literacy(kept: DataFrame, literate_label: Column) -> DataFrame:
    """Per (ano, id_municipio, ID_Rede): sampling-weight sums and the weighted literacy rate."""
    weighted = F.col("alfabetizado").isNotNull() & F.col("peso_aluno").isNotNull()
    literate = weighted & (F.col("alfabetizado") == literate_label)
    out = kept.groupBy("ano", "id_municipio", "ID_Rede").agg(
        F.coalesce(F.sum(F.when(weighted, F.col("peso_aluno"))), F.lit(0.0)).alias("weight_assessed"),
        F.coalesce(F.sum(F.when(literate, F.col("peso_aluno"))), F.lit(0.0)).alias("weight_literate"),
    )
    return out.withColumn("weighted_rate", percentage(F.col("weight_literate"), F.col("weight_assessed")))


def school_rates(kept: DataFrame, literate_label: Column) -> DataFrame:
    """Per (ano, id_escola): students assessed and literate, and the literacy rate."""
    out = kept.groupBy("ano", "id_escola").agg(
        F.count("id_aluno").alias("alunos_avaliados"),
        F.count_if(F.col("alfabetizado") == literate_label).alias("alunos_alfabetizados"),
    )
    return out.withColumn("taxa_alfabetizacao", percentage(F.col("alunos_alfabetizados"), F.col("alunos_avaliados")))


def score_percentiles(kept: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate score percentiles per (ano, UF) with an exact count of scores.

    percentile_approx keeps a mergeable quantile sketch per group, so partial
    sketches are built map-side; its rank error is at most 1/accuracy of the
    group size.
    """
    scored = kept.where(nan_to_null(F.col("proficiencia")).isNotNull())
    q = F.percentile_approx("proficiencia", list(quantiles), accuracy)
    grouped = scored.groupBy("ano", "UF").agg(F.count(F.lit(1)).alias("scores"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return grouped.select("ano", "UF", "scores", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def flag_mismatches(silver: DataFrame, literacy: FlagCodes, cutoff: float) -> DataFrame:
    """Per year: rows whose literacy flag can be checked against the score, and those that disagree."""
    yes, no = literacy.label_of(1), literacy.label_of(0)
    checked = F.col("proficiencia").isNotNull() & ((F.col("alfabetizado") == yes) | (F.col("alfabetizado") == no))
    disagree = checked & ((F.col("proficiencia") >= F.lit(float(cutoff))) != (F.col("alfabetizado") == yes))
    return (
        silver.groupBy("ano")
        .agg(F.count_if(checked).alias("checked"), F.count_if(disagree).alias("mismatched"))
        .where(F.col("checked") > 0)
    )


def repeated_students(silver: DataFrame) -> DataFrame:
    """(ano, id_aluno) pairs held by two or more Silver rows, with distinct scores and places."""
    present = silver.where(F.col("id_aluno").isNotNull() & (F.col("id_aluno") != ""))
    return (
        present.groupBy("ano", "id_aluno")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("proficiencia").alias("distinct_scores"),
            F.count_distinct("id_municipio").alias("municipalities"),
        )
        .where(F.col("records") >= 2)
    )


# Quality rules of the Silver student table: name and the column that is null on failure.
SILVER_CHECKS = [
    ("rede_unknown", "ID_Rede"),
    ("presenca_unknown", "presenca"),
    ("preenchimento_unknown", "preenchimento_caderno"),
    ("alfabetizado_unknown", "alfabetizado"),
    ("municipio_unknown", "Municipio"),
    ("id_aluno_missing", "id_aluno"),
]


def validation_report(silver: DataFrame) -> DataFrame:
    """Rows failing each Silver quality rule, and those of them the facts exclude.

    One pass over Silver computes every counter; the result always has one row
    per rule.
    """
    missing_key = F.lit(False)
    for key in FACT_KEYS:
        missing_key = missing_key | F.col(key).isNull()
    aggs = []
    for name, column in SILVER_CHECKS:
        fails = F.col(column).isNull()
        aggs += [F.count_if(fails).alias(f"{name}__rows"), F.count_if(fails & missing_key).alias(f"{name}__excluded")]
    totals = silver.agg(*aggs)
    entries = [
        F.struct(F.lit(name).alias("check"), F.col(f"{name}__rows").alias("rows"), F.col(f"{name}__excluded").alias("excluded_from_facts"))
        for name, _ in SILVER_CHECKS
    ]
    return totals.select(F.explode(F.array(*entries)).alias("r")).select(
        F.col("r.check").alias("check"),
        F.col("r.rows").cast("bigint").alias("rows"),
        F.col("r.excluded_from_facts").cast("bigint").alias("excluded_from_facts"),
    )


def orphan_codes(student_input: DataFrame, municipios: DataFrame) -> DataFrame:
    """Municipality codes of student rows with no municipality, with rows and distinct years.

    The anti-join runs against the small municipality table; the aggregate is
    keyed by the orphan code and combined map-side.
    """
    codes = student_input.select(strip(F.col("id_municipio")).alias("id_municipio"), "ano").where(
        F.col("id_municipio").isNotNull() & (F.col("id_municipio") != "")
    )
    known = municipios.select(F.col("municipio_id").cast("string").alias("id_municipio")).where(
        F.col("id_municipio").isNotNull()
    )
    orphans = codes.join(known, "id_municipio", "left_anti")
    return orphans.groupBy("id_municipio").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ano").cast("bigint").alias("years")
    )


def key_overlap(events: DataFrame, batch: DataFrame, key: str = "id_aluno") -> DataFrame:
    """Parsable events, those whose id also appears in the batch table, and the distinct such ids.

    Ids are compared after stripping; null or empty ids never match.  Events are
    few beside batch rows, so their counted ids are stored first: a semi-join of known
    size then drops the batch rows without an event before any of them moves.
    """
    counted = stored(events.groupBy(strip(F.col(key)).alias("k")).agg(F.count("*").alias("events")), "event-ids")
    known = counted.where("k != ''").select("k")
    found = batch.select(strip(F.col(key)).alias("k")).join(known, "k", "left_semi").distinct().withColumn("hit", F.lit(True))
    return counted.join(found, "k", "left").agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(F.col("hit"), F.col("events"))), F.lit(0)).cast("bigint").alias("overlapping_events"),
        F.count("hit").cast("bigint").alias("overlapping_ids"),
    )


def unpivot_targets(stacked_targets: DataFrame) -> DataFrame:
    """One row per target row and target year with a non-null value."""
    years = target_year_columns(stacked_targets)
    entries = [F.struct(F.lit(y).cast("bigint").alias("target_year"), F.col(c).cast("double").alias("meta")) for y, c in years.items()]
    exploded = stacked_targets.select("grain", "ano", "place", "Rede", "ID_Rede", F.explode(F.array(*entries)).alias("t"))
    return exploded.select(
        "grain", "ano", "place", "Rede", "ID_Rede", F.col("t.target_year").alias("target_year"), F.col("t.meta").alias("meta")
    ).where(F.col("meta").isNotNull())
