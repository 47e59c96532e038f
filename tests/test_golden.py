"""A hand-built fixture taken from Bronze to Gold, with every expected fact stated.

All rows below are made up for the test: three municipalities, a duplicate that
appears only after stripping, an absentee, a null student id, unknown network
and municipality codes, and a year that has no target column.
"""

from __future__ import annotations

import pytest

from letralake.operators.literacy import SILVER_STUDENT_COLUMNS, CodeTables, silver_students, silver_targets
from letralake.operators.lookup import RepeatedKeyError
from letralake.operators.star import build_facts, check_targets, dimensions, municipal_counts, student_groups

STUDENTS = [
    # ano, id_municipio, id_aluno, rede, presenca, preenchimento_caderno, alfabetizado
    (2024, "3550308", "a1", "3", "1", "1", "1"),
    (2024, "3550308", "a1\t", "3", "1", "1", "1"),
    (2024, "3550308", "a2", "3", "1", "1", "0"),
    (2024, "3550308", "a3", "3", "0", "0", None),
    (2024, "3509502", "a4", "3", "1", "1", "1"),
    (2024, "3509502", None, "3", "1", "1", "1"),
    (2024, "3304557", "a5", "3", "1", "0", "0"),
    (2023, "3304557", "a6", "2", "1", "1", "1"),
    (2024, "3304557", "a7", "9", "1", "1", "1"),
    (2024, "9999999", "a8", "3", "1", "1", "1"),
    (2024, "3304557", None, "4", "1", "1", "0"),
]
STUDENT_DDL = (
    "ano bigint, id_municipio string, id_aluno string, rede string, presenca string, "
    "preenchimento_caderno string, alfabetizado string"
)
META = ", ".join(f"meta_alfabetizacao_{y} double" for y in range(2024, 2031))


def targets(value_2024: float) -> tuple:
    return tuple(float(value_2024 + 5 * i) for i in range(7))


@pytest.fixture(scope="module")
def model(spark):
    codes = CodeTables.build(
        rede=spark.createDataFrame(
            [(1, "Federal"), (2, "Estadual"), (3, "Municipal"), (4, "Privada"), (5, "Pública")], "ID_tipo_rde bigint, Rede string"
        ),
        presenca=spark.createDataFrame([(0, "Ausente"), (1, "Presente")], "ID_presenca bigint, Descricao string"),
        alfabetizado=spark.createDataFrame(
            [(0, "Aluno não-alfabetizado"), (1, "Aluno alfabetizado")], "id_alfabetizado bigint, descricao string"
        ),
        preenchimento=spark.createDataFrame(
            [(0, "Prova não preenchida"), (1, "Prova preenchida")], "id_preenchimento bigint, descricao string"
        ),
        municipios=spark.createDataFrame(
            [(3550308, "São Paulo", "SP"), (3509502, "Campinas", "SP"), (3304557, "Rio de Janeiro", "RJ")],
            "municipio_id bigint, Municipio string, UF string",
        ),
    )
    students = spark.createDataFrame(STUDENTS, STUDENT_DDL)
    silver = silver_students(students, codes).select(*[c for c in SILVER_STUDENT_COLUMNS if c in (
        "ano", "id_municipio", "id_aluno", "presenca", "preenchimento_caderno", "alfabetizado", "ID_Rede", "Rede",
        "Municipio", "UF")])
    mt = spark.createDataFrame(
        [(2024, "3550308", "Municipal", *targets(60)), (2023, "3304557", "Estadual", *targets(50))],
        f"ano bigint, id_municipio string, rede string, {META}",
    )
    st = spark.createDataFrame([(2024, "SP", "Municipal", *targets(62))], f"ano bigint, sigla_uf string, rede string, {META}")
    nt = spark.createDataFrame([(2024, "Municipal", *targets(64))], f"ano bigint, rede string, {META}")
    facts = build_facts(
        municipal_counts(silver, codes),
        silver_targets(mt, codes.rede),
        silver_targets(st, codes.rede),
        silver_targets(nt, codes.rede),
    )
    return {"codes": codes, "silver": silver, "facts": facts, "targets": (mt, st, nt)}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_silver_drops_the_duplicate_only(model):
    assert model["silver"].count() == 10


def test_dimensions_hold_null_members(model):
    dims = dimensions(student_groups(model["silver"], model["codes"]))
    assert dims["dim_municipio"].count() == 4
    assert dims["dim_rede"].count() == 4
    assert dims["dim_tempo"].count() == 2
    assert dims["dim_uf"].count() == 3
    assert [r[0] for r in dims["dim_uf"].collect()] == ["RJ", "SP", None]


def test_municipal_fact(model):
    assert rows(model["facts"].municipal) == sorted(
        [
            (2023, "3304557", 2, 1, 1, 1, 1, 100.0, 100.0, 100.0, None),
            (2024, "3304557", 3, 1, 0, 1, 0, 0.0, 100.0, 0.0, None),
            (2024, "3304557", 4, 0, 0, 1, 1, None, None, None, None),
            (2024, "3509502", 3, 1, 2, 2, 2, 200.0, 200.0, 200.0, None),
            (2024, "3550308", 3, 3, 1, 2, 2, 33.33, 66.67, 66.67, 60.0),
        ],
        key=repr,
    )


def test_state_fact(model):
    assert rows(model["facts"].state) == sorted(
        [
            (2023, "RJ", 2, 1, 1, 1, 1, 100.0, 100.0, 100.0, None),
            (2024, "RJ", 3, 1, 0, 1, 0, 0.0, 100.0, 0.0, None),
            (2024, "RJ", 4, 0, 0, 1, 1, None, None, None, None),
            (2024, "SP", 3, 4, 3, 4, 4, 75.0, 100.0, 100.0, 62.0),
        ],
        key=repr,
    )


def test_national_fact(model):
    assert rows(model["facts"].national) == sorted(
        [
            (2023, 2, 1, 1, 1, 1, 100.0, 100.0, 100.0, None),
            (2024, 3, 5, 3, 5, 4, 60.0, 100.0, 80.0, 64.0),
            (2024, 4, 0, 0, 1, 1, None, None, None, None),
        ],
        key=repr,
    )


def test_repeated_target_key_fails_naming_it(spark, model):
    codes = model["codes"]
    mt, st, nt = model["targets"]
    conflicting = mt.unionByName(spark.createDataFrame([(2024, "3550308", "Municipal", *targets(61))], mt.schema))
    with pytest.raises(RepeatedKeyError, match=r"2024\|3550308\|3"):
        check_targets({"municipio": silver_targets(conflicting, codes.rede)})
    exact_copy = mt.unionByName(mt)
    facts = build_facts(
        municipal_counts(model["silver"], codes),
        silver_targets(exact_copy, codes.rede),
        silver_targets(st, codes.rede),
        silver_targets(nt, codes.rede),
    )
    assert facts.municipal.count() == 5
