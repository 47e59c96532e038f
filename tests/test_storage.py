"""Stored tables: copies and their expiry, landed batches and their compaction, counts per year."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from letralake.plans import jobs
from letralake.plans.model import LiteracyModel
from letralake.sources import paths
from letralake.sources.landed import LandedBatches
from letralake.sources.lake import BRONZE, SILVER, Lake

SCHEMA = "ano long, value string"


@pytest.fixture
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="lake-"))


def _rows(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def _values(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_expiry_keeps_the_newest_copies(spark, lake):
    for number in range(4):
        lake.write(_rows(spark, (2023, str(number))), SILVER, "t")
    copies = lake.copies(SILVER, "t")
    with pytest.raises(ValueError):
        lake.expire(SILVER, "t", keep=0)
    assert lake.expire(SILVER, "t", keep=5) == []
    assert lake.expire(SILVER, "t", keep=2) == copies[:2]
    assert lake.copies(SILVER, "t") == copies[2:] and _values(lake.read(SILVER, "t")) == [(2023, "3")]
    assert lake.expire(SILVER, "t", keep=2) == []
    assert lake.expire(SILVER, "t", keep=1) == copies[2:3]
    lake.write(_rows(spark, (2023, "4")), SILVER, "t")
    assert lake.path(SILVER, "t") > copies[3] and _values(lake.read(SILVER, "t")) == [(2023, "4")]


def test_copies_of_other_runs_are_never_deleted(spark, lake, monkeypatch):
    for number in range(2):
        lake.write(_rows(spark, (2023, str(number))), SILVER, "t")
    monkeypatch.setattr(paths, "_made", set())
    assert lake.expire(SILVER, "t", keep=1) == [] and len(lake.copies(SILVER, "t")) == 2


def test_compaction_keeps_every_row_once_and_years_apart(spark, lake):
    schema = spark.createDataFrame([], SCHEMA).schema
    landed = LandedBatches(spark, f"{lake.root}/landed")
    assert landed.read(schema).count() == 0 and landed.compact(schema) == []
    expected = []
    for batch in range(4):
        rows = [(2023, f"a{batch}"), (2024, f"b{batch}"), (None, f"c{batch}")]
        landed.write_batch(_rows(spark, *rows), "w", batch)
        expected += rows
    before = landed.read(schema)
    assert len(landed.compact(schema)) == 3  # one file for each year, null being one
    same = lambda frame: sorted(frame.collect(), key=str) == sorted(spark.createDataFrame(expected, SCHEMA).collect(), key=str)
    assert same(before) and same(landed.read(schema))  # a reader that began earlier still finds its files
    assert landed.remove_merged() and same(landed.read(schema))
    landed.write_batch(_rows(spark, *rows), "w", 3)  # the last batch comes again after a failure
    assert same(landed.read(schema))
    assert landed.compact(schema) == []
    landed.write_batch(_rows(spark, (2024, "late")), "w", 4)
    landed.write_batch(_rows(spark, (2024, "other")), "v", 0)
    expected += [(2024, "late"), (2024, "other")]
    assert same(landed.read(schema))
    merged = landed.compact(schema)
    landed.remove_merged()
    assert len(merged) == 1 and "=2024/" in merged[0] and same(landed.read(schema))
    assert len(landed.paths()) == 3
    assert {row["ano"] for row in landed.read(schema, years=[None, 2023]).collect()} == {None, 2023}
    assert all("2024" not in path.split("stored_ano=")[1] for path in landed.paths(years=[None, 2023]))


def test_years_are_pruned_by_folder(spark, lake):
    lake.write(_rows(spark, (2023, "a"), (2024, "b"), (None, "c")), BRONZE, "t", by_year=True)
    read = lake.read(BRONZE, "t", years=[2024])
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "stored_ano" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert read.columns == ["ano", "value"] and _values(read) == [(2024, "b")]


def test_only_changed_years_are_counted_again(spark, small, lake, monkeypatch):
    model = LiteracyModel(spark, small)
    silver = model.silver.cache()
    lake.write(silver, SILVER, "alunos", partition_by=["ano"])
    counted = []
    real = jobs.student_groups

    def watched(rows, codes):
        counted.append({row["ano"] for row in rows.select("ano").distinct().collect()})
        return real(rows, codes)

    monkeypatch.setattr(jobs, "student_groups", watched)
    everything = {row["ano"] for row in silver.select("ano").distinct().collect()}
    jobs.count_students(lake, model.codes)
    jobs.count_students(lake, model.codes)
    assert counted == [everything]
    lake.write(silver.where("ano = 2023 and ID_Rede = 3"), SILVER, "alunos", partition_by=["ano"], replace_partitions_only=True)
    again = jobs.count_students(lake, model.codes)
    assert counted == [everything, {2023}]
    full = real(jobs.read_silver_students(lake), model.codes)
    assert full.exceptAll(again.select(full.columns)).count() == 0 and again.count() == full.count()
    assert again.where(F.col("ano") == 2023).agg(F.sum("rows")).first()[0] == silver.where("ano = 2023 and ID_Rede = 3").count()
