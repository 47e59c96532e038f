"""Profiles and reconciliation against stated values."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from letralake.functions.numbers import whole_number
from letralake.plans import queries as q
from letralake.sources.lake import SILVER, Lake
from letralake.sources.tables import read_table


def _sorted(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_row_counts_balance(spark, small):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ["codigo_rede", "codigo_presenca", "codigo_preenchimento", "codigo_alfabetizado", "municipios", "codigo_uf"]:
        read_table(spark, small, name).write.parquet(f"{folder}/{name}.parquet")
    student = read_table(spark, small, "alunos").where("id_aluno is not null").limit(2).cache()
    first = student.limit(1)
    padded = first.withColumn("caderno", F.concat("caderno", F.lit("\t")))
    student.unionByName(first).unionByName(padded).write.parquet(f"{folder}/alunos.parquet")
    events = read_table(spark, small, "eventos_alunos")
    whole = events.where("conteudo like '%}'").limit(1).cache()
    again = whole.withColumn("arquivo", F.lit("again.json"))
    broken = whole.select(F.lit("broken.json").alias("arquivo"), "recebido_em", F.lit("{").alias("conteudo"))
    whole.unionByName(again).unionByName(broken).write.parquet(f"{folder}/eventos_alunos.parquet")
    # Two students and one event stay of four rows and two whole events.
    assert _sorted(q.reconcile_row_counts(spark, folder)) == [(4, 2, 1, 3, 3, True)]


def test_only_given_partitions_are_replaced(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"))
    schema = "ano long, UF string, v string"
    lake.write(spark.createDataFrame([(2023, "AA", "old"), (2023, "BB", "old"), (2024, "AA", "old")], schema), SILVER, "t", ["ano", "UF"], replace_partitions_only=True)
    lake.write(spark.createDataFrame([(2023, "AA", "new"), (2025, "AA", "new")], schema), SILVER, "t", ["ano", "UF"], replace_partitions_only=True)
    found = _sorted(lake.read(SILVER, "t").select("ano", "UF", "v"))
    assert found == [(2023, "AA", "new"), (2023, "BB", "old"), (2024, "AA", "old"), (2025, "AA", "new")]


def test_small_fractions_are_not_whole(spark):
    texts = ["3.0000000000000000001", "0.0000000000000000001", "30e-1", "15e-1", "9223372036854775807"]
    found = spark.createDataFrame([(text,) for text in texts], "s string").select(whole_number("s"))
    assert [row[0] for row in found.collect()] == [None, None, 3, None, 9223372036854775807]
