"""Batch jobs: round trips, reruns, failures, profiles and models."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from letralake.functions.events import EVENT_SCHEMA
from letralake.operators.analysis import attendance_outliers, gap_trend, kept_by_fact_rules
from letralake.operators.literacy import latest_results, silver_students
from letralake.operators.lookup import RepeatedKeyError
from letralake.plans import jobs
from letralake.plans import queries as q
from letralake.plans.model import LiteracyModel
from letralake.sources.lake import BRONZE, GOLD_FACTS, Lake
from letralake.sources.tables import CODE_COLUMNS, CSV_FORMAT, CSV_READING, code_entries, load_code_tables, read_table, scan_table
from letralake.streaming.events import EventDrain


def fresh_lake(spark) -> Lake:
    return Lake(spark, tempfile.mkdtemp(prefix="lake-"))


def reader_of(spark, folder):
    def read(name):
        return read_table(spark, folder, name)

    return read


def snapshot(df):
    """Rows as sorted text, so NaN equals NaN and nulls sort."""
    return sorted(repr(tuple(r)) for r in df.collect())


def test_a_table_is_replaced_only_by_a_complete_copy(spark):
    lake = fresh_lake(spark)
    first = lake.write(spark.range(3), BRONZE, "t")
    reader = lake.read(BRONZE, "t")
    with pytest.raises(Exception, match="stopped"):
        lake.write(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id")), BRONZE, "t")
    assert lake.read(BRONZE, "t").count() == 3
    assert lake.write(spark.range(2), BRONZE, "t").rows == 2
    assert (lake.read(BRONZE, "t").count(), reader.count(), first.rows) == (2, 3, 3)
    assert first.bytes > 0 and lake.size(BRONZE, "t") > 0


def test_bad_streamed_files_keep_their_text(spark, tmp_path):
    lake = fresh_lake(spark)
    # Invented events, the second one cut off on purpose.
    (tmp_path / "good.json").write_text('{"ano": 2024}')
    (tmp_path / "bad.json").write_text('{"ano": 20')
    EventDrain(spark, str(tmp_path), lake).run()
    assert [tuple(row) for row in jobs.quarantined_events(lake).collect()] == [("bad.json", '{"ano": 20')]


def test_only_the_last_event_of_a_student_and_year_stays(spark, small):
    codes = LiteracyModel(spark, small).codes
    batch = spark.createDataFrame([(2024, " a ", "batch"), (2023, "a", "batch"), (2024, "b", "batch"), (None, "a", "batch"), (2024, "", "batch")], "ano long, id_aluno string, caderno string")
    batch = batch.select(*[F.col(c) if c in batch.columns else F.lit(None).cast(t).alias(c) for c, t in ((f.name, f.dataType) for f in EVENT_SCHEMA)])
    rows = [("1", 5, 2024, "a", "old", False), ("3", 9, 2024, "a ", "new", False), ("2", 9, 2024, "a", "tie", False), ("4", 9, 2024, "", "loose", False), ("5", 10, 2024, "b", "bad", True)]
    events = spark.createDataFrame(rows, "arquivo string, recebido_em long, ano long, id_aluno string, caderno string, corrupt boolean")
    events = events.select("arquivo", "recebido_em", "corrupt", *[F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA])
    found = latest_results(batch, events, codes.rede).select("ano", "id_aluno", "caderno")
    assert snapshot(found) == sorted(map(repr, [(2024, "a ", "new"), (2024, "", "loose"), (2023, "a", "batch"), (2024, "b", "batch"), (None, "a", "batch"), (2024, "", "batch")]))


def test_revisions_lead_to_the_state_fact(spark, small):
    last = {}
    for row in q.state_rate_revisions(spark, small).orderBy("month").collect():
        key = (row.ano, row.UF, row.ID_Rede)
        assert row.previous_taxa == last.get(key, row).taxa_alfabetizacao or key not in last
        last[key] = row
    facts = {(r.ano, r.UF, r.ID_Rede): r for r in LiteracyModel(spark, small).rates.state.collect()}
    assert last
    for key, row in last.items():
        assert (row.alunos_avaliados, row.alunos_alfabetizados, row.taxa_alfabetizacao) == (facts[key].alunos_avaliados, facts[key].alunos_alfabetizados, facts[key].taxa_alfabetizacao)


def test_score_variance_adds_up(spark, small):
    kept = kept_by_fact_rules(LiteracyModel(spark, small).silver).where("proficiencia is not null")
    scores = kept.select("ano", "UF", "id_municipio", "id_escola", "proficiencia").toPandas()
    for row in q.score_inequality_by_state(spark, small).collect():
        own = scores[(scores.ano == row.ano) & (scores.UF == row.UF)]
        places = own.groupby("id_municipio").proficiencia.transform("mean")
        schools = own.groupby(["id_municipio", "id_escola"], dropna=False).proficiencia.transform("mean")
        expected = [len(own), own.proficiencia.mean(), own.proficiencia.var(ddof=0), ((places - own.proficiencia.mean()) ** 2).mean(), ((schools - places) ** 2).mean(), ((own.proficiencia - schools) ** 2).mean()]
        assert list(row)[2:] == pytest.approx(expected, abs=1e-4)


def test_csv_keeps_every_text_apart(spark, tmp_path):
    # Made-up texts that CSV tends to damage.
    texts = ["", None, " a ", "\tb\t", 'say "x", y', "line\nbreak", "cr\r\nlf", "Ação", "3.0", "NaN", "\\N", "\\", '"', "#c"]
    rows = [(n, text, value) for n, (text, value) in enumerate(zip(texts, [0.1 + 0.2, None, float("nan"), 1e300] * 4))]
    frame = spark.createDataFrame(rows, "n long, text string, value double")
    frame.write.options(**CSV_FORMAT).csv(str(tmp_path / "t"))
    assert snapshot(scan_table(spark, "csv", CSV_READING, str(tmp_path / "t"), frame.schema)) == snapshot(frame)
    with pytest.raises(AnalysisException):
        scan_table(spark, "csv", CSV_READING, str(tmp_path / "missing"), frame.schema)


def test_students_decode_with_code_tables_from_csv(spark, small, tmp_path):
    for name in CODE_COLUMNS:
        read_table(spark, small, name).write.options(**CSV_FORMAT).csv(str(tmp_path / f"{name}.csv"))
    m = LiteracyModel(spark, small)
    students = m.table("alunos")
    assert snapshot(silver_students(students, load_code_tables(spark, str(tmp_path), "csv"))) == snapshot(silver_students(students, m.codes))
    read_table(spark, small, "codigo_rede").write.mode("append").options(**CSV_FORMAT).csv(str(tmp_path / "codigo_rede.csv"))
    with pytest.raises(RepeatedKeyError, match="codigo_rede.csv"):
        code_entries(spark, str(tmp_path))


def test_two_drains_with_own_checkpoints_keep_every_event(spark, tmp_path):
    inbox, lake = tmp_path / "inbox", fresh_lake(spark)
    inbox.mkdir()
    for n in range(2):
        # An invented event.
        (inbox / f"aluno_{n}.json").write_text('{"ano": 2024, "id_aluno": "a%d"}' % n)
        EventDrain(spark, str(inbox), lake, checkpoint=str(tmp_path / f"checkpoint{n}")).run()
    landed = jobs.read_streamed_bronze(lake)
    assert sorted(row["id_aluno"] for row in landed.select("id_aluno").collect()) == ["a0", "a0", "a1"]


def write_events(inbox, number: int) -> None:
    """Invented events, one in each file."""
    inbox.mkdir()
    for n in range(number):
        (inbox / f"aluno_{n}.json").write_text('{"ano": 2024, "id_aluno": "a%d", "serie": "ã"}' % n, encoding="utf-8")


def test_many_event_files_are_drained_in_few_tasks(spark, tmp_path):
    write_events(tmp_path / "inbox", 300)
    lake, tracker = fresh_lake(spark), spark.sparkContext.statusTracker()
    known = next(n for n in range(1 << 30) if all(tracker.getStageInfo(n + m) is None for m in range(2000)))
    EventDrain(spark, str(tmp_path / "inbox"), lake).run()
    stages = [tracker.getStageInfo(n) for n in range(known, known + 50)]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 64
    landed = jobs.read_streamed_bronze(lake)
    assert {tuple(row) for row in landed.select("id_aluno", "serie").collect()} == {(f"a{n}", "ã") for n in range(300)}


def test_gold_is_not_written_when_events_fail_to_land(spark, small):
    lake = fresh_lake(spark)

    def land():
        raise OSError("unreadable")

    with pytest.raises(jobs.StageFailed, match="Gold was not written"):
        jobs.batch_bronze_to_gold(spark, reader_of(spark, small), lake, LiteracyModel(spark, small).codes, land_events=land)
    assert not lake.exists(GOLD_FACTS, "fato_alfabetizacao_municipio")


def test_gap_trend_skips_years_without_rows(spark):
    rows = [(2021, "SP", 3, 50.0, None), (2023, "SP", 3, 55.0, 60.0), (2025, "SP", 3, 64.5, 66.0), (2025, "RJ", 3, 10.0, 20.0)]
    found = gap_trend(spark.createDataFrame(rows, "ano long, UF string, ID_Rede long, taxa_alfabetizacao double, meta double"))
    assert {(r.UF, r.ano): (r.gap, r.previous_ano, r.gap_change) for r in found.collect()} == {
        ("SP", 2021): (None, None, None), ("SP", 2023): (-5.0, 2021, None), ("SP", 2025): (-1.5, 2023, 3.5), ("RJ", 2025): (-10.0, None, None)
    }


def test_attendance_outliers_compare_with_the_whole_municipality(spark, small):
    m = LiteracyModel(spark, small)
    yes, no = (m.codes.presenca.table.where(f"ID_presenca = {n}").first()["Descricao"] for n in (1, 0))
    rows = [(2024, "1", "A", f"a{n}", yes, "x") for n in range(8)] + [(2024, "1", "B", f"b{n}", no if n else yes, "x") for n in range(4)]
    kept = spark.createDataFrame([*rows, (2024, "1", None, "c", yes, "x")], "ano long, id_municipio string, id_escola string, id_aluno string, presenca string, alfabetizado string")
    (found,) = attendance_outliers(kept, m.codes).collect()
    assert (found.id_escola, found.taxa_presenca, found.taxa_presenca_municipio, found.gap) == ("B", 25.0, 76.92, -51.92)


def test_percentiles_within_rank_error(spark, small):
    result = q.proficiency_percentiles_approx(spark, small).collect()
    silver = LiteracyModel(spark, small).silver.dropna(subset=["ano", "id_municipio", "UF", "ID_Rede", "Rede", "proficiencia"])
    scores = silver.select("ano", "UF", "proficiencia").toPandas()
    for row in result:
        group = scores[(scores.ano == row["ano"]) & (scores.UF == row["UF"])].proficiencia
        n = len(group)
        assert row["scores"] == n
        for quantile, column in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = row[column]
            assert (group < v).sum() <= quantile * n + 0.01 * n
            assert (group <= v).sum() >= quantile * n - 0.01 * n
