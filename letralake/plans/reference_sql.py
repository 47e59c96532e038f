"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is one SELECT over the source tables registered as views under
their own names.  They restate the rules of the Spark code independently and
serve as its test oracle; they are not used by the jobs.  Shared steps are
common-table-expression fragments joined into each statement.
"""

from __future__ import annotations

from letralake.functions.text import UNICODE_WHITESPACE

# The Unicode whitespace set as a DuckDB expression of chr() calls.
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _whole(expr: str) -> str:
    d = f"TRY_CAST({_strip(f'CAST({expr} AS VARCHAR)')} AS DOUBLE)"
    return f"(CASE WHEN NOT isnan({d}) AND {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def _nan_null(expr: str) -> str:
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def _pct(n: str, d: str) -> str:
    return f"(round_even(CAST({n} AS DOUBLE) / nullif(CAST({d} AS DOUBLE), 0) * 100 * 100, 0) / 100)"


_STUDENT_TEXT = ["id_municipio", "id_escola", "id_aluno", "caderno", "serie", "rede", "presenca",
                 "preenchimento_caderno", "alfabetizado"]
_STUDENT_COLS = "ano, id_municipio, id_escola, id_aluno, caderno, serie, rede, presenca, preenchimento_caderno, proficiencia, peso_aluno, alfabetizado"
_TARGET_YEARS = list(range(2024, 2031))
_META_COLS = ", ".join(f"meta_alfabetizacao_{y}" for y in _TARGET_YEARS)


def _json_text(key: str) -> str:
    return f"json_extract_string(doc, '$.{key}')"


# Events parsed: one row per document, typed fields null when corrupt.
PARSED_EVENTS_CTE = f"""
ev_raw AS (
  SELECT arquivo, recebido_em, conteudo, ok, CASE WHEN ok THEN conteudo ELSE '{{}}' END AS doc
  FROM (
    SELECT *, coalesce(json_valid(conteudo) AND json_type(CASE WHEN json_valid(conteudo) THEN conteudo END) = 'OBJECT', false) AS ok
    FROM eventos_alunos
  )
),
parsed_events AS (
  SELECT arquivo, recebido_em,
    CASE WHEN ok AND json_type(doc, '$.ano') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(doc, '$.ano') AS BIGINT) END AS ano,
    {", ".join(f"CASE WHEN ok THEN {_json_text(k)} END AS {k}" for k in ["id_municipio", "id_escola", "id_aluno", "caderno", "serie", "rede", "presenca", "preenchimento_caderno"])},
    CASE WHEN ok AND json_type(doc, '$.proficiencia') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(doc, '$.proficiencia') AS DOUBLE) END AS proficiencia,
    CASE WHEN ok AND json_type(doc, '$.peso_aluno') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(doc, '$.peso_aluno') AS DOUBLE) END AS peso_aluno,
    CASE WHEN ok THEN {_json_text('alfabetizado')} END AS alfabetizado,
    NOT ok AS corrupt
  FROM ev_raw
)"""

# Parsable events as student rows, network labels turned into code digits.
EVENT_STUDENTS_CTE = f"""
{PARSED_EVENTS_CTE},
event_students AS (
  SELECT e.ano, e.id_municipio, e.id_escola, e.id_aluno, e.caderno, e.serie,
         coalesce(CAST(r.ID_tipo_rde AS VARCHAR), e.rede) AS rede,
         e.presenca, e.preenchimento_caderno, e.proficiencia, e.peso_aluno, e.alfabetizado
  FROM parsed_events e LEFT JOIN codigo_rede r ON {_strip('e.rede')} = {_strip('r.Rede')}
  WHERE NOT e.corrupt
)"""


def _silver_from(source: str) -> str:
    cleaned = ", ".join(
        [
            "ano",
            *[f"{_strip(c)} AS {c}" for c in _STUDENT_TEXT],
        ]
    )
    return f"""
cleaned AS (
  SELECT DISTINCT {cleaned},
         {_nan_null('proficiencia')} AS proficiencia, {_nan_null('peso_aluno')} AS peso_aluno
  FROM {source}
),
silver AS (
  SELECT c.ano, c.id_municipio, c.id_escola, c.id_aluno, c.caderno, c.serie,
         {_strip('pr.Descricao')} AS presenca, {_strip('pc.descricao')} AS preenchimento_caderno,
         c.proficiencia, c.peso_aluno, {_strip('al.descricao')} AS alfabetizado,
         r.ID_tipo_rde AS ID_Rede, {_strip('r.Rede')} AS Rede,
         {_strip('m.Municipio')} AS Municipio, {_strip('m.UF')} AS UF
  FROM cleaned c
  LEFT JOIN codigo_rede r ON r.ID_tipo_rde = {_whole('c.rede')}
  LEFT JOIN codigo_presenca pr ON pr.ID_presenca = {_whole('c.presenca')}
  LEFT JOIN codigo_alfabetizado al ON al.id_alfabetizado = {_whole('c.alfabetizado')}
  LEFT JOIN codigo_preenchimento pc ON pc.id_preenchimento = {_whole('c.preenchimento_caderno')}
  LEFT JOIN municipios m ON CAST(m.municipio_id AS VARCHAR) = c.id_municipio
)"""


# Batch plus events, stacked.
STUDENT_INPUT_CTE = f"""
{EVENT_STUDENTS_CTE},
student_input AS (
  SELECT {_STUDENT_COLS} FROM alunos
  UNION ALL
  SELECT {_STUDENT_COLS} FROM event_students
)"""

# Silver students from batch plus every parsable event.
SILVER_CTE = f"""{STUDENT_INPUT_CTE},{_silver_from('student_input')}"""

# Silver students from the batch table alone.
SILVER_BATCH_CTE = _silver_from("alunos").lstrip()


def _clean_targets(table: str, place: str | None) -> str:
    place_sel = f"{_strip(place)} AS {place}, " if place else ""
    return f"""
  SELECT DISTINCT ano, {place_sel}{_strip('rede')} AS Rede,
         {", ".join(f"{_nan_null(f'meta_alfabetizacao_{y}')} AS meta_alfabetizacao_{y}" for y in _TARGET_YEARS)}
  FROM {table}"""


def _meta_of_year(alias: str) -> str:
    cases = " ".join(f"WHEN {y} THEN {alias}.meta_alfabetizacao_{y}" for y in _TARGET_YEARS)
    return f"(CASE {alias}.ano {cases} END)"


# Cleaned target tables with the network code of each label.
TARGETS_CTE = f"""
t_mun AS ({_clean_targets('meta_alfabetizacao_municipio', 'id_municipio')}),
t_uf AS ({_clean_targets('meta_alfabetizacao_uf', 'sigla_uf')}),
t_br AS ({_clean_targets('meta_alfabetizacao_brasil', None)}),
silver_targets AS (
  SELECT 'municipio' AS grain, t.ano, t.id_municipio AS place, t.Rede, r.ID_tipo_rde AS ID_Rede, {", ".join(f"t.meta_alfabetizacao_{y}" for y in _TARGET_YEARS)}
  FROM t_mun t LEFT JOIN codigo_rede r ON r.Rede = t.Rede
  UNION ALL
  SELECT 'uf', t.ano, t.sigla_uf, t.Rede, r.ID_tipo_rde, {", ".join(f"t.meta_alfabetizacao_{y}" for y in _TARGET_YEARS)}
  FROM t_uf t LEFT JOIN codigo_rede r ON r.Rede = t.Rede
  UNION ALL
  SELECT 'brasil', t.ano, CAST(NULL AS VARCHAR), t.Rede, r.ID_tipo_rde, {", ".join(f"t.meta_alfabetizacao_{y}" for y in _TARGET_YEARS)}
  FROM t_br t LEFT JOIN codigo_rede r ON r.Rede = t.Rede
),
target_meta AS (
  SELECT grain, ano, place, ID_Rede, {_meta_of_year('s')} AS meta
  FROM silver_targets s
  WHERE ano IS NOT NULL AND ID_Rede IS NOT NULL AND (grain = 'brasil' OR place IS NOT NULL)
)"""

_LABELS = """
labels AS (
  SELECT (SELECT max(trim(descricao)) FROM codigo_alfabetizado WHERE id_alfabetizado = 1) AS literate,
         (SELECT max(trim(Descricao)) FROM codigo_presenca WHERE ID_presenca = 1) AS present,
         (SELECT max(trim(descricao)) FROM codigo_preenchimento WHERE id_preenchimento = 1) AS completed
)"""

_COUNTS = """
  count(id_aluno)::BIGINT AS alunos_avaliados,
  (count(*) FILTER (WHERE alfabetizado = (SELECT literate FROM labels)))::BIGINT AS alunos_alfabetizados,
  (count(*) FILTER (WHERE presenca = (SELECT present FROM labels)))::BIGINT AS alunos_presentes,
  (count(*) FILTER (WHERE preenchimento_caderno = (SELECT completed FROM labels)))::BIGINT AS provas_preenchidas"""

_SUMS = ", ".join(f"sum({c})::BIGINT AS {c}" for c in ["alunos_avaliados", "alunos_alfabetizados", "alunos_presentes", "provas_preenchidas"])


def _measures(alias: str) -> str:
    return (
        f"{alias}.alunos_avaliados, {alias}.alunos_alfabetizados, {alias}.alunos_presentes, {alias}.provas_preenchidas, "
        f"{_pct(f'{alias}.alunos_alfabetizados', f'{alias}.alunos_avaliados')} AS taxa_alfabetizacao, "
        f"{_pct(f'{alias}.alunos_presentes', f'{alias}.alunos_avaliados')} AS taxa_presenca, "
        f"{_pct(f'{alias}.provas_preenchidas', f'{alias}.alunos_avaliados')} AS taxa_preenchimento"
    )


# Silver, counts at the three grains and the three facts with targets.
FACTS_CTE = f"""{SILVER_CTE},{TARGETS_CTE},{_LABELS},
kept AS (
  SELECT * FROM silver
  WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND UF IS NOT NULL AND ID_Rede IS NOT NULL AND Rede IS NOT NULL
),
c_mun AS (SELECT ano, id_municipio, UF, ID_Rede, {_COUNTS} FROM kept GROUP BY ano, id_municipio, UF, ID_Rede),
c_uf AS (SELECT ano, UF, ID_Rede, {_SUMS} FROM c_mun GROUP BY ano, UF, ID_Rede),
c_br AS (SELECT ano, ID_Rede, {_SUMS} FROM c_uf GROUP BY ano, ID_Rede),
rates_municipal AS (SELECT c.ano, c.id_municipio, c.ID_Rede, {_measures('c')} FROM c_mun c),
rates_state AS (SELECT c.ano, c.UF, c.ID_Rede, {_measures('c')} FROM c_uf c),
rates_national AS (SELECT c.ano, c.ID_Rede, {_measures('c')} FROM c_br c),
fact_municipal AS (
  SELECT c.ano, c.id_municipio, c.ID_Rede, {_measures('c')}, t.meta
  FROM c_mun c LEFT JOIN target_meta t
    ON t.grain = 'municipio' AND t.ano = c.ano AND t.place = c.id_municipio AND t.ID_Rede = c.ID_Rede
),
fact_municipal_uf AS (
  SELECT f.*, c.UF FROM fact_municipal f JOIN c_mun c USING (ano, id_municipio, ID_Rede)
),
fact_state AS (
  SELECT c.ano, c.UF, c.ID_Rede, {_measures('c')}, t.meta
  FROM c_uf c LEFT JOIN target_meta t
    ON t.grain = 'uf' AND t.ano = c.ano AND t.place = c.UF AND t.ID_Rede = c.ID_Rede
),
fact_national AS (
  SELECT c.ano, c.ID_Rede, {_measures('c')}, t.meta
  FROM c_br c LEFT JOIN target_meta t
    ON t.grain = 'brasil' AND t.ano = c.ano AND t.ID_Rede = c.ID_Rede
)"""

SILVER_STUDENTS_SQL = f"WITH {SILVER_BATCH_CTE} SELECT * FROM silver"
SILVER_REFRESH_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"
FACT_MUNICIPAL_SQL = f"WITH {FACTS_CTE} SELECT * FROM fact_municipal"
FACT_STATE_SQL = f"WITH {FACTS_CTE} SELECT * FROM fact_state"
FACT_NATIONAL_SQL = f"WITH {FACTS_CTE} SELECT * FROM fact_national"
DIM_MUNICIPALITY_SQL = f"WITH {SILVER_CTE} SELECT DISTINCT id_municipio, Municipio, UF FROM silver"
DIM_NETWORK_SQL = f"WITH {SILVER_CTE} SELECT DISTINCT ID_Rede, Rede FROM silver"
DIM_TIME_SQL = f"WITH {SILVER_CTE} SELECT DISTINCT ano FROM silver"
DIM_STATE_SQL = f"WITH {SILVER_CTE} SELECT DISTINCT UF FROM silver"

# --------------------------------------------------------------------------- analyses

LITERACY_TREND_SQL = f"""WITH {FACTS_CTE}
SELECT id_municipio, ID_Rede, ano, taxa_alfabetizacao,
       lag(ano) OVER w AS previous_ano,
       taxa_alfabetizacao - lag(taxa_alfabetizacao) OVER w AS change_pp
FROM rates_municipal
WINDOW w AS (PARTITION BY id_municipio, ID_Rede ORDER BY ano)"""

TARGET_ATTAINMENT_SQL = f"""WITH {FACTS_CTE}
SELECT ano, id_municipio, ID_Rede, taxa_alfabetizacao, meta,
       taxa_alfabetizacao - meta AS gap, taxa_alfabetizacao - meta >= 0 AS met
FROM fact_municipal WHERE taxa_alfabetizacao IS NOT NULL AND meta IS NOT NULL"""

WORST_GAP_SQL = f"""WITH {FACTS_CTE},
att AS (
  SELECT f.ano, f.id_municipio, f.ID_Rede, f.taxa_alfabetizacao - f.meta AS gap, {_strip('m.UF')} AS UF
  FROM fact_municipal f LEFT JOIN municipios m ON CAST(m.municipio_id AS VARCHAR) = f.id_municipio
  WHERE f.taxa_alfabetizacao IS NOT NULL AND f.meta IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ano, UF ORDER BY gap, id_municipio, ID_Rede) AS rank FROM att
)
SELECT ano, UF, CAST(rank AS INTEGER) AS rank, id_municipio, ID_Rede, gap FROM ranked WHERE rank <= 5"""

STATE_RANKING_SQL = f"""WITH {FACTS_CTE}
SELECT ano, ID_Rede, UF, taxa_alfabetizacao,
       CAST(rank() OVER (PARTITION BY ano, ID_Rede ORDER BY taxa_alfabetizacao DESC) AS INTEGER) AS rank
FROM rates_state WHERE taxa_alfabetizacao IS NOT NULL"""

WEIGHTED_RATE_SQL = f"""WITH {FACTS_CTE},
w AS (
  SELECT ano, id_municipio, ID_Rede,
    coalesce(sum(peso_aluno) FILTER (WHERE alfabetizado IS NOT NULL AND peso_aluno IS NOT NULL), 0) AS weight_assessed,
    coalesce(sum(peso_aluno) FILTER (WHERE alfabetizado IS NOT NULL AND peso_aluno IS NOT NULL
                                     AND alfabetizado = (SELECT literate FROM labels)), 0) AS weight_literate
  FROM kept GROUP BY ano, id_municipio, ID_Rede
)
SELECT *, {_pct('weight_literate', 'weight_assessed')} AS weighted_rate FROM w"""

SCHOOL_RATES_SQL = f"""WITH {FACTS_CTE},
s AS (
  SELECT ano, id_escola, count(id_aluno)::BIGINT AS alunos_avaliados,
    (count(*) FILTER (WHERE alfabetizado = (SELECT literate FROM labels)))::BIGINT AS alunos_alfabetizados
  FROM kept GROUP BY ano, id_escola
)
SELECT *, {_pct('alunos_alfabetizados', 'alunos_avaliados')} AS taxa_alfabetizacao FROM s"""

FLAG_MISMATCH_SQL = f"""WITH {SILVER_CTE},
lab AS (
  SELECT (SELECT max(trim(descricao)) FROM codigo_alfabetizado WHERE id_alfabetizado = 1) AS yes,
         (SELECT max(trim(descricao)) FROM codigo_alfabetizado WHERE id_alfabetizado = 0) AS no
),
c AS (
  SELECT ano, proficiencia, alfabetizado = (SELECT yes FROM lab) AS is_yes
  FROM silver
  WHERE proficiencia IS NOT NULL AND (alfabetizado = (SELECT yes FROM lab) OR alfabetizado = (SELECT no FROM lab))
)
SELECT ano, count(*)::BIGINT AS checked, (count(*) FILTER (WHERE (proficiencia >= 743) <> is_yes))::BIGINT AS mismatched
FROM c GROUP BY ano"""

REPEATED_IDS_SQL = f"""WITH {SILVER_CTE}
SELECT ano, id_aluno, count(*)::BIGINT AS records, count(DISTINCT proficiencia)::BIGINT AS distinct_scores,
       count(DISTINCT id_municipio)::BIGINT AS municipalities
FROM silver WHERE id_aluno IS NOT NULL AND id_aluno <> ''
GROUP BY ano, id_aluno HAVING count(*) >= 2"""

VALIDATION_REPORT_SQL = f"""WITH {SILVER_CTE},
s AS (
  SELECT *, (ano IS NULL OR id_municipio IS NULL OR UF IS NULL OR ID_Rede IS NULL OR Rede IS NULL) AS excl FROM silver
)
SELECT 'rede_unknown' AS "check", (count(*) FILTER (WHERE ID_Rede IS NULL))::BIGINT AS rows,
       (count(*) FILTER (WHERE ID_Rede IS NULL AND excl))::BIGINT AS excluded_from_facts FROM s
UNION ALL SELECT 'presenca_unknown', (count(*) FILTER (WHERE presenca IS NULL))::BIGINT,
       (count(*) FILTER (WHERE presenca IS NULL AND excl))::BIGINT FROM s
UNION ALL SELECT 'preenchimento_unknown', (count(*) FILTER (WHERE preenchimento_caderno IS NULL))::BIGINT,
       (count(*) FILTER (WHERE preenchimento_caderno IS NULL AND excl))::BIGINT FROM s
UNION ALL SELECT 'alfabetizado_unknown', (count(*) FILTER (WHERE alfabetizado IS NULL))::BIGINT,
       (count(*) FILTER (WHERE alfabetizado IS NULL AND excl))::BIGINT FROM s
UNION ALL SELECT 'municipio_unknown', (count(*) FILTER (WHERE Municipio IS NULL))::BIGINT,
       (count(*) FILTER (WHERE Municipio IS NULL AND excl))::BIGINT FROM s
UNION ALL SELECT 'id_aluno_missing', (count(*) FILTER (WHERE id_aluno IS NULL))::BIGINT,
       (count(*) FILTER (WHERE id_aluno IS NULL AND excl))::BIGINT FROM s"""

ORPHAN_CODES_SQL = f"""WITH {STUDENT_INPUT_CTE},
codes AS (SELECT {_strip('id_municipio')} AS id_municipio, ano FROM student_input)
SELECT id_municipio, count(*)::BIGINT AS rows, count(DISTINCT ano)::BIGINT AS years
FROM codes
WHERE id_municipio IS NOT NULL AND id_municipio <> ''
  AND id_municipio NOT IN (SELECT CAST(municipio_id AS VARCHAR) FROM municipios WHERE municipio_id IS NOT NULL)
GROUP BY id_municipio"""

RECONCILE_GRAINS_SQL = f"""WITH {FACTS_CTE},
m AS (SELECT ano, ID_Rede, {_SUMS} FROM rates_municipal GROUP BY ano, ID_Rede),
s AS (SELECT ano, ID_Rede, {_SUMS} FROM rates_state GROUP BY ano, ID_Rede),
long_n AS (UNPIVOT (SELECT ano, ID_Rede, alunos_avaliados, alunos_alfabetizados, alunos_presentes, provas_preenchidas FROM rates_national)
           ON alunos_avaliados, alunos_alfabetizados, alunos_presentes, provas_preenchidas INTO NAME measure VALUE national),
long_m AS (UNPIVOT m ON alunos_avaliados, alunos_alfabetizados, alunos_presentes, provas_preenchidas INTO NAME measure VALUE municipal_sum),
long_s AS (UNPIVOT s ON alunos_avaliados, alunos_alfabetizados, alunos_presentes, provas_preenchidas INTO NAME measure VALUE state_sum)
SELECT n.ano, n.ID_Rede, n.measure, CAST(m.municipal_sum AS BIGINT) AS municipal_sum, CAST(s.state_sum AS BIGINT) AS state_sum,
       CAST(n.national AS BIGINT) AS national,
       coalesce(m.municipal_sum = n.national AND s.state_sum = n.national, false) AS agree
FROM long_n n
LEFT JOIN long_m m ON m.ano = n.ano AND m.ID_Rede = n.ID_Rede AND m.measure = n.measure
LEFT JOIN long_s s ON s.ano = n.ano AND s.ID_Rede = n.ID_Rede AND s.measure = n.measure"""

TARGET_COVERAGE_SQL = f"""WITH {FACTS_CTE}
SELECT 'municipio' AS grain, ano, count(*)::BIGINT AS fact_rows, count(meta)::BIGINT AS with_target,
       (count(*) FILTER (WHERE meta IS NOT NULL AND taxa_alfabetizacao IS NULL))::BIGINT AS target_without_rate
FROM fact_municipal GROUP BY ano
UNION ALL
SELECT 'uf', ano, count(*), count(meta), count(*) FILTER (WHERE meta IS NOT NULL AND taxa_alfabetizacao IS NULL)
FROM fact_state GROUP BY ano
UNION ALL
SELECT 'brasil', ano, count(*), count(meta), count(*) FILTER (WHERE meta IS NOT NULL AND taxa_alfabetizacao IS NULL)
FROM fact_national GROUP BY ano"""

UNPIVOT_TARGETS_SQL = f"""WITH {TARGETS_CTE},
long AS (
  UNPIVOT silver_targets ON {_META_COLS} INTO NAME col VALUE meta
)
SELECT grain, ano, place, Rede, ID_Rede, CAST(substr(col, 20) AS BIGINT) AS target_year, meta
FROM long WHERE meta IS NOT NULL"""

PROJECTION_SQL = f"""WITH {FACTS_CTE},
pts AS (SELECT * FROM fact_municipal WHERE taxa_alfabetizacao IS NOT NULL),
fit AS (
  SELECT id_municipio, ID_Rede, count(DISTINCT ano)::BIGINT AS years,
         covar_pop(ano::DOUBLE, taxa_alfabetizacao) / var_pop(ano::DOUBLE) AS slope,
         avg(ano::DOUBLE) AS mx, avg(taxa_alfabetizacao) AS my
  FROM pts GROUP BY id_municipio, ID_Rede HAVING count(DISTINCT ano) >= 2
),
latest AS (
  SELECT place AS id_municipio, ID_Rede, arg_max_null(meta_alfabetizacao_2030, ano) AS meta_2030
  FROM silver_targets WHERE grain = 'municipio' AND place IS NOT NULL AND ID_Rede IS NOT NULL AND ano IS NOT NULL
  GROUP BY place, ID_Rede
)
SELECT f.id_municipio, f.ID_Rede, f.years, f.slope, f.my - f.slope * f.mx AS intercept,
       f.my + f.slope * (2030 - f.mx) AS projected_2030, l.meta_2030,
       (f.my + f.slope * (2030 - f.mx)) < l.meta_2030 AS at_risk
FROM fit f LEFT JOIN latest l USING (id_municipio, ID_Rede)"""

SIGNIFICANT_CHANGES_SQL = f"""WITH {FACTS_CTE},
v AS (
  SELECT ano, UF, id_municipio, id_escola, peso_aluno AS w,
         CASE WHEN alfabetizado = (SELECT literate FROM labels) THEN 100.0 ELSE 0.0 END AS v
  FROM kept WHERE alfabetizado IS NOT NULL AND isfinite(peso_aluno) AND peso_aluno > 0
),
r AS (SELECT ano, UF, sum(w) AS total, sum(w * v) / sum(w) AS rate FROM v GROUP BY ano, UF),
d AS (
  SELECT v.ano, v.UF, r.rate, sum(w * (v - r.rate)) / any_value(r.total) AS d
  FROM v JOIN r ON v.ano = r.ano AND v.UF = r.UF GROUP BY v.ano, v.UF, r.rate, id_municipio, id_escola
),
e AS (
  SELECT ano, UF, rate, count(*)::BIGINT AS schools,
         CASE WHEN count(*) > 1 THEN sqrt(count(*) / (count(*) - 1) * sum(d * d)) END AS err
  FROM d GROUP BY ano, UF, rate
),
c AS (
  SELECT *, lag(ano) OVER w AS previous_ano, round_even(rate - lag(rate) OVER w, 4) AS change,
         round_even(sqrt(err * err + lag(err) OVER w * lag(err) OVER w), 4) AS change_error
  FROM e WINDOW w AS (PARTITION BY UF ORDER BY ano)
)
SELECT ano, UF, schools, round_even(rate, 4) AS rate, round_even(err, 4) AS std_error, previous_ano, change, change_error,
       abs(change) > 1.96 * change_error AS significant
FROM c"""

EXPLAINED_CHANGES_SQL = f"""WITH {FACTS_CTE},
p AS (SELECT ano, UF, id_municipio, ID_Rede, alunos_avaliados AS n, alunos_alfabetizados AS k FROM fact_municipal_uf WHERE alunos_avaliados > 0),
s AS (
  SELECT ano, UF, sum(n) AS n, 100.0 * sum(k) / sum(n) AS rate, lag(ano) OVER (PARTITION BY UF ORDER BY ano) AS previous_ano
  FROM p GROUP BY ano, UF
),
g AS (
  SELECT s.ano, s.UF, count(*)::BIGINT AS pairs,
         sum((b.n / s.n + a.n / o.n) / 2 * (100.0 * b.k / b.n - 100.0 * a.k / a.n)) AS progress
  FROM s JOIN s o ON o.UF = s.UF AND o.ano = s.previous_ano
  JOIN p b ON b.ano = s.ano AND b.UF = s.UF
  JOIN p a ON a.ano = o.ano AND a.id_municipio = b.id_municipio AND a.ID_Rede = b.ID_Rede
  GROUP BY s.ano, s.UF
)
SELECT s.ano, s.UF, s.previous_ano, round_even(s.rate, 4) AS taxa_alfabetizacao, round_even(s.rate - o.rate, 4) AS change,
       coalesce(g.pairs, 0) AS pairs, round_even(coalesce(g.progress, 0), 4) AS progress,
       round_even(s.rate - o.rate - coalesce(g.progress, 0), 4) AS composition
FROM s JOIN s o ON o.UF = s.UF AND o.ano = s.previous_ano LEFT JOIN g ON g.ano = s.ano AND g.UF = s.UF"""

MISSING_CHILDREN_SQL = f"""WITH {FACTS_CTE},
short AS (
  SELECT *, (SELECT min(more) FROM (SELECT unnest(range(0, 2 * alunos_avaliados + 2)) AS more)
             WHERE {_pct('alunos_alfabetizados + more', 'alunos_avaliados')} >= meta) AS missing_children
  FROM fact_municipal_uf WHERE taxa_alfabetizacao < meta
)
SELECT ano, UF, CAST(row_number() OVER w AS INTEGER) AS rank, id_municipio, ID_Rede, alunos_avaliados, alunos_alfabetizados, meta, missing_children,
       {_pct('sum(missing_children) OVER w', 'sum(missing_children) OVER (PARTITION BY ano, UF)')} AS cumulative_share
FROM short WINDOW w AS (PARTITION BY ano, UF ORDER BY missing_children DESC, id_municipio, ID_Rede ROWS UNBOUNDED PRECEDING)"""

BACKTEST_SQL = f"""WITH {FACTS_CTE},
cases AS (
  SELECT c.ano, c.ID_Rede, c.taxa_alfabetizacao AS rate, arg_max(e.taxa_alfabetizacao, e.ano) AS latest,
         regr_intercept(e.taxa_alfabetizacao, e.ano - 2020) + regr_slope(e.taxa_alfabetizacao, e.ano - 2020) * (c.ano - 2020) AS line
  FROM rates_municipal c JOIN rates_municipal e ON e.id_municipio = c.id_municipio AND e.ID_Rede = c.ID_Rede AND e.ano < c.ano
  WHERE c.taxa_alfabetizacao IS NOT NULL AND e.taxa_alfabetizacao IS NOT NULL
  GROUP BY c.ano, c.ID_Rede, c.id_municipio, c.taxa_alfabetizacao HAVING count(*) >= 2
)
SELECT ano, ID_Rede, count(*)::BIGINT AS cases, round_even(avg(abs(line - rate)), 4) AS line_error,
       round_even(avg(line - rate), 4) AS line_bias, round_even(avg(abs(latest - rate)), 4) AS last_rate_error
FROM cases GROUP BY ano, ID_Rede"""

# --------------------------------------------------------------------------- operators over raw tables

KEY_OVERLAP_SQL = f"""WITH {PARSED_EVENTS_CTE},
ev AS (SELECT {_strip('id_aluno')} AS k FROM parsed_events WHERE NOT corrupt),
b AS (SELECT DISTINCT {_strip('id_aluno')} AS k FROM alunos WHERE {_strip('id_aluno')} <> ''),
m AS (SELECT ev.k, b.k IS NOT NULL AS hit FROM ev LEFT JOIN b ON ev.k = b.k)
SELECT count(*)::BIGINT AS events, (count(*) FILTER (WHERE hit))::BIGINT AS overlapping_events,
       count(DISTINCT k) FILTER (WHERE hit)::BIGINT AS overlapping_ids FROM m"""

SCAN_JSON_EVENTS_SQL = f"""WITH {PARSED_EVENTS_CTE}
SELECT arquivo, ano, id_municipio, id_escola, id_aluno, caderno, serie, rede, presenca, preenchimento_caderno,
       proficiencia, peso_aluno, alfabetizado, corrupt FROM parsed_events"""

QUARANTINE_SQL = f"""WITH {PARSED_EVENTS_CTE}
SELECT e.arquivo, e.recebido_em, e.conteudo FROM eventos_alunos e JOIN parsed_events p USING (arquivo) WHERE p.corrupt"""

UNION_BATCH_STREAM_SQL = f"""WITH {EVENT_STUDENTS_CTE}
SELECT {_STUDENT_COLS}, 'batch' AS source FROM alunos
UNION ALL
SELECT {_STUDENT_COLS}, 'stream' AS source FROM event_students"""

COERCE_INTEGER_SQL = f"""SELECT rede, {_whole('rede')} AS code, count(*)::BIGINT AS rows FROM alunos GROUP BY rede"""

CLASSIFY_SQL = """SELECT proficiencia, alfabetizado,
       CASE WHEN proficiencia IS NULL OR isnan(proficiencia) THEN NULL WHEN proficiencia >= 743 THEN 1 ELSE 0 END::BIGINT AS literate
FROM alunos"""

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM alunos"

STRIP_STRINGS_SQL = f"""SELECT ano, {", ".join(f"{_strip(c)} AS {c}" for c in ["id_municipio", "id_escola", "id_aluno", "caderno", "serie", "rede", "presenca", "preenchimento_caderno"])},
       proficiencia, peso_aluno, {_strip('alfabetizado')} AS alfabetizado FROM alunos"""

FILTER_COMPLETE_KEYS_SQL = f"""WITH {SILVER_BATCH_CTE}
SELECT * FROM silver
WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND UF IS NOT NULL AND ID_Rede IS NOT NULL AND Rede IS NOT NULL"""

LOOKUP_JOIN_SQL = """SELECT a.*, m.Municipio, m.UF FROM alunos a
LEFT JOIN municipios m ON CAST(m.municipio_id AS VARCHAR) = a.id_municipio"""


def _decode_sql(column: str, table: str, key: str, label: str) -> str:
    return f"""SELECT v.{column}, c.{label} AS label, v.rows FROM (
  SELECT {column}, count(*)::BIGINT AS rows FROM alunos GROUP BY {column}) v
LEFT JOIN {table} c ON c.{key} = {_whole(f'v.{column}')}"""


DECODE_NETWORK_SQL = f"""SELECT v.rede, c.ID_tipo_rde AS ID_Rede, c.Rede AS Rede, v.rows FROM (
  SELECT rede, count(*)::BIGINT AS rows FROM alunos GROUP BY rede) v
LEFT JOIN codigo_rede c ON c.ID_tipo_rde = {_whole('v.rede')}"""
DECODE_ATTENDANCE_SQL = _decode_sql("presenca", "codigo_presenca", "ID_presenca", "Descricao")
DECODE_LITERACY_SQL = _decode_sql("alfabetizado", "codigo_alfabetizado", "id_alfabetizado", "descricao")
DECODE_COMPLETION_SQL = _decode_sql("preenchimento_caderno", "codigo_preenchimento", "id_preenchimento", "descricao")

ENCODE_NETWORK_SQL = f"""WITH v AS (
  SELECT rede, count(*)::BIGINT AS rows FROM (
    SELECT rede FROM meta_alfabetizacao_municipio UNION ALL SELECT rede FROM meta_alfabetizacao_uf
    UNION ALL SELECT rede FROM meta_alfabetizacao_brasil) GROUP BY rede
)
SELECT v.rede, {_strip('v.rede')} AS Rede, c.ID_tipo_rde AS ID_Rede, v.rows
FROM v LEFT JOIN codigo_rede c ON c.Rede = {_strip('v.rede')}"""

ENRICH_STATE_SQL = f"""WITH v AS (
  SELECT {_strip('sigla_uf')} AS sigla_uf, count(*)::BIGINT AS rows FROM meta_alfabetizacao_uf GROUP BY 1
)
SELECT v.sigla_uf, c.id_uf, c.sigla AS UF, c.nome AS Nome_UF, c.regiao, v.rows
FROM v LEFT JOIN codigo_uf c ON c.sigla = v.sigla_uf"""

ENRICH_MUNICIPALITY_SQL = f"""WITH v AS (
  SELECT {_strip('id_municipio')} AS id_municipio, count(*)::BIGINT AS rows FROM alunos GROUP BY 1
)
SELECT v.id_municipio, {_strip('m.Municipio')} AS Municipio, {_strip('m.UF')} AS UF, v.rows
FROM v LEFT JOIN municipios m ON CAST(m.municipio_id AS VARCHAR) = v.id_municipio"""


def _repeated(table: str, keys: list[str]) -> str:
    key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""SELECT '{table}' AS table_name, {key_text} AS key_value, count(*)::BIGINT AS rows,
       count(DISTINCT t)::BIGINT AS distinct_rows
FROM {table} t WHERE {not_null} GROUP BY {", ".join(keys)} HAVING count(*) > 1"""


CHECK_CARDINALITY_SQL = "\nUNION ALL\n".join(
    _repeated(t, k)
    for t, k in [
        ("municipios", ["municipio_id"]),
        ("codigo_uf", ["sigla"]),
        ("codigo_rede", ["ID_tipo_rde"]),
        ("codigo_presenca", ["ID_presenca"]),
        ("codigo_preenchimento", ["id_preenchimento"]),
        ("codigo_alfabetizado", ["id_alfabetizado"]),
        ("meta_alfabetizacao_municipio", ["ano", "id_municipio", "rede"]),
        ("meta_alfabetizacao_uf", ["ano", "sigla_uf", "rede"]),
        ("meta_alfabetizacao_brasil", ["ano", "rede"]),
    ]
)

SILVER_MUNICIPALITIES_SQL = f"""WITH mun AS (
  SELECT DISTINCT municipio_id, {_strip('Municipio')} AS municipio, {_strip('UF')} AS uf FROM municipios
),
st AS (
  SELECT DISTINCT id_uf, {_strip('sigla')} AS sigla, {_strip('nome')} AS nome, {_strip('regiao')} AS regiao FROM codigo_uf
)
SELECT m.municipio_id, m.municipio, s.id_uf, s.sigla AS uf, s.nome AS nome_uf, s.regiao
FROM mun m LEFT JOIN st s ON s.sigla = m.uf"""

SILVER_TARGETS_SQL = f"""WITH {TARGETS_CTE} SELECT * FROM silver_targets"""

BRONZE_ALUNOS_SQL = "SELECT * FROM alunos"
BRONZE_MUNICIPAL_TARGETS_SQL = "SELECT * FROM meta_alfabetizacao_municipio"

STREAM_RUNNING_COUNTS_SQL = f"""WITH {PARSED_EVENTS_CTE},
d AS (
  SELECT DISTINCT ano, id_municipio, id_escola, id_aluno, caderno, serie, rede, presenca, preenchimento_caderno,
         proficiencia, peso_aluno, alfabetizado
  FROM parsed_events WHERE NOT corrupt
)
SELECT ano, {_strip('id_municipio')} AS id_municipio, {_strip('rede')} AS rede, count(*)::BIGINT AS events,
       (count(*) FILTER (WHERE presenca = '1'))::BIGINT AS present,
       (count(*) FILTER (WHERE alfabetizado = '1'))::BIGINT AS literate
FROM d GROUP BY 1, 2, 3"""

EVENT_ARRIVALS_SQL = f"""WITH {PARSED_EVENTS_CTE},
per_day AS (
  SELECT CAST(recebido_em AS DATE) AS day, count(*)::BIGINT AS files, (count(*) FILTER (WHERE corrupt))::BIGINT AS bad_files
  FROM parsed_events GROUP BY 1
),
firsts AS (
  SELECT CAST(min(recebido_em) AS DATE) AS day
  FROM parsed_events WHERE NOT corrupt
  GROUP BY ano, id_municipio, id_escola, id_aluno, caderno, serie, rede, presenca, preenchimento_caderno,
           proficiencia, peso_aluno, alfabetizado
),
new_per_day AS (SELECT day, count(*)::BIGINT AS new_events FROM firsts GROUP BY day)
SELECT p.day, p.files, p.bad_files, coalesce(n.new_events, 0)::BIGINT AS new_events
FROM per_day p LEFT JOIN new_per_day n USING (day)"""

STREAM_CONSUME_ONCE_SQL = "SELECT arquivo, 1::BIGINT AS times_landed FROM eventos_alunos"

SCAN_PARQUET_PREFIX_SQL = """SELECT ano, id_municipio, id_escola, id_aluno, caderno, serie, rede, presenca, preenchimento_caderno,
       proficiencia, CASE WHEN ano <= 2021 THEN NULL ELSE peso_aluno END AS peso_aluno, alfabetizado,
       CASE WHEN ano >= 2025 THEN 'lote-c' END AS origem
FROM alunos"""

CODE_TABLE_SQL = "SELECT ID_tipo_rde, Rede FROM codigo_rede"

REGIONAL_RATES_SQL = f"""WITH {FACTS_CTE},
r AS (
  SELECT c.ano, {_strip('u.regiao')} AS regiao, c.ID_Rede, {_SUMS.replace('sum(', 'sum(c.')}
  FROM c_mun c LEFT JOIN codigo_uf u ON {_strip('u.sigla')} = c.UF
  GROUP BY c.ano, {_strip('u.regiao')}, c.ID_Rede
)
SELECT r.ano, r.regiao, r.ID_Rede, {_measures('r')} FROM r"""
