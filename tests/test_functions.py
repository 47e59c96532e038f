"""Column expressions: stripping, whole numbers, rounding, rates, JSON validity and parsing."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from letralake.functions import (
    UNICODE_WHITESPACE,
    at_or_above,
    is_single_json_object,
    parse_event,
    percentage,
    round_half_even,
    strip,
    whole_number,
)
from letralake.operators.clean import ColumnNameCollision, standard_names
from letralake.operators.literacy import parse_events


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_whitespace_set_is_exactly_python_isspace():
    assert set(UNICODE_WHITESPACE) == {chr(i) for i in range(0x110000) if chr(i).isspace()}
    assert len(UNICODE_WHITESPACE) == 29


def test_strip_removes_unicode_whitespace_only_at_the_ends(spark):
    values = ["\tab c\n", " x　", "   ", None, "a b", "\u0085é "]
    got = [r[0] for r in one_column(spark, values, "s string").select(strip("s")).collect()]
    assert got == ["ab c", "x", "", None, "a b", "é"]


def test_whole_number_reads_text_codes(spark):
    values = ["3", "3.0", " 3", "2\t", "3.5", "x", "", None, "1e3", "NaN", "Infinity", "-0", "3d", "3f", "0x1p1", "900719925474099301"]
    got = [r[0] for r in one_column(spark, values, "s string").select(whole_number("s")).collect()]
    assert got == [3, 3, 3, 2, None, None, None, None, 1000, None, None, 0, None, None, None, 900719925474099301]


def test_plain_codes_are_read_quickly(spark):
    """Digits need no test for an exponent, which takes many times as long."""

    def seconds(text: str) -> float:
        codes = spark.range(200_000, numPartitions=1).select(F.format_string(text, F.col("id") % 7).alias("s"))
        started = time.perf_counter()
        assert codes.where(whole_number("s") >= 0).count() == 200_000
        return time.perf_counter() - started

    seconds("%d"), seconds("%de0")  # the first run of each compiles its code
    assert 3 * seconds("%d") < seconds("%de0")


def test_whole_number_reads_exponents_and_zeros(spark):
    """An exponent may make up for decimals, or take away no more than zeros."""
    cases = {"1.5e1": 15, "1.50e1": 15, "1.55e1": None, "100e-2": 1, "100.00e-2": 1, "150e-2": None, "0e-5": 0, "0.0e3": 0,
             ".5e1": 5, "+2E+1": 20, "1e": None, ".": None, "3.": 3, ".0": 0, "1e99999999999": None, "1e40": None, "3.0000000000000000000001": None}
    got = [r[0] for r in one_column(spark, list(cases), "s string").select(whole_number("s")).collect()]
    assert got == list(cases.values())


def test_four_codes_decode_in_code_that_the_jvm_compiles(spark, capsys):
    """The JVM only interprets a method of more than 8000 bytes, several times as slowly."""
    row = spark.createDataFrame([("1", "0", "1", "2")], "a string, b string, c string, d string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        names = spark.range(5).select("id", F.col("id").cast("string").alias("name"))
        for c in row.columns:
            codes = F.broadcast(names.toDF(f"{c}_id", f"{c}_name"))
            row = row.join(codes, whole_number(c) == F.col(f"{c}_id"), "left")
        capsys.readouterr()
        row.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_round_half_even_matches_scaled_rint(spark):
    df = spark.createDataFrame([(1, 32), (23, 4000), (49, 4000), (2, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(percentage("n", "d")).collect()]
    assert got == [3.12, 0.57, 1.23, 66.67, None]
    halves = spark.createDataFrame([(0.125,), (0.375,)], "x double").select(round_half_even(F.col("x"), 2))
    assert [r[0] for r in halves.collect()] == [0.12, 0.38]


def test_cutoff_is_inclusive_and_null_safe(spark):
    df = one_column(spark, [742.99, 743.0, None, float("nan"), 199.99], "x double")
    got = [r[0] for r in df.select(at_or_above("x", 743)).collect()]
    assert got == [0, 1, None, None, 0]


@pytest.mark.parametrize(
    "text, ok",
    [
        ('{"ano": 2024}', True),
        ('  {"ano": 2024}\n', True),
        ('{"ano": 2024, "id_municipio": 14', False),
        ('{"ano": 2024} trailing', False),
        ('{"ano": 2024}{"ano": 2025}', False),
        ("[1, 2]", False),
        ("", False),
        ("null", False),
        ('{"a": [1, {"b": 2}], "c": "x"}', True),
        ('{"a": 1}]x', False),
        ("{'a': 1}", False),
    ],
)
def test_single_json_object(spark, text, ok):
    got = one_column(spark, [text], "s string").select(is_single_json_object("s")).first()[0]
    assert got is ok


def test_parse_event_keeps_numbers_as_text_and_nulls_bad_values(spark):
    # A made-up event document, with an extra key and a score given as text.
    doc = '{"ano": 2024, "id_municipio": 1468912, "serie": 2, "rede": " municipal", "proficiencia": "abc", "extra": 1}'
    row = one_column(spark, [doc, '{"ano": 2024'], "s string").select(parse_event("s").alias("e")).collect()
    first = row[0]["e"]
    assert first["ano"] == 2024 and first["id_municipio"] == "1468912" and first["serie"] == "2"
    assert first["rede"] == " municipal" and first["proficiencia"] is None and first["alfabetizado"] is None
    assert row[1]["e"] is None


def test_standard_names_and_collisions():
    assert standard_names([" ID  Aluno ", "ID_tipo_rde", "Município"]) == ["id__aluno", "id_tipo_rde", "município"]
    with pytest.raises(ColumnNameCollision, match="a_b"):
        standard_names(["A b", "a_b"])


def test_filters_on_parsed_events_do_not_parse_again(spark):
    events = spark.createDataFrame([("a.json", '{"ano": 2024}'), ("b.json", "{")], "arquivo string, conteudo string")  # made up for the test
    good = parse_events(events).where("not corrupt and ano = 2024")
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("jsonObjectKeys") == 1
    assert [(row["arquivo"], row["ano"]) for row in good.collect()] == [("a.json", 2024)]
