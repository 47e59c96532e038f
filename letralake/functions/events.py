"""Parsing of student event documents (one JSON object per file)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The twelve fields of a student event, in the order of the batch student table.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("ano", T.LongType()),
        T.StructField("id_municipio", T.StringType()),
        T.StructField("id_escola", T.StringType()),
        T.StructField("id_aluno", T.StringType()),
        T.StructField("caderno", T.StringType()),
        T.StructField("serie", T.StringType()),
        T.StructField("rede", T.StringType()),
        T.StructField("presenca", T.StringType()),
        T.StructField("preenchimento_caderno", T.StringType()),
        T.StructField("proficiencia", T.DoubleType()),
        T.StructField("peso_aluno", T.DoubleType()),
        T.StructField("alfabetizado", T.StringType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]


def is_single_json_object(text: Column | str) -> Column:
    """True when the text is exactly one complete JSON object.

    As the first of two elements of an array, the text must leave the array at
    length two, which rejects truncated documents, trailing content and several
    values; json_object_keys() rejects scalars and arrays, and a strict parse
    rejects single quotes.  Never null.
    """
    t = F.col(text) if isinstance(text, str) else text
    one_value = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    is_object = F.json_object_keys(t).isNotNull()
    is_strict = F.from_json(t, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.coalesce(one_value & is_object & is_strict, F.lit(False))


def parse_event(text: Column | str) -> Column:
    """The event document as a struct of the twelve typed fields; null when corrupt.

    Keys are read by name.  Text fields keep strings exactly and take a JSON
    number as its literal text; a value that cannot take its column's type is
    null, as is a missing key.  When the document is not one JSON object the
    whole struct is null.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(is_single_json_object(t), F.from_json(t, EVENT_SCHEMA, {"mode": "PERMISSIVE"}))
