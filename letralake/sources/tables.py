"""Reading source tables, code tables and folders of Parquet files."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from letralake.operators.literacy import CodeTables
from letralake.operators.lookup import check_reference_tables

# The six tables delivered by the warehouse and landed in Bronze.
SOURCE_TABLES = [
    "alunos",
    "municipios",
    "codigo_uf",
    "meta_alfabetizacao_municipio",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_brasil",
]
TARGET_TABLES = ["meta_alfabetizacao_municipio", "meta_alfabetizacao_uf", "meta_alfabetizacao_brasil"]
CODE_TABLES = ["codigo_rede", "codigo_presenca", "codigo_alfabetizado", "codigo_preenchimento"]
# How tables are written as CSV, and read back with nulls and empty texts kept apart.
CSV_FORMAT = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Null is an empty field without quotes; a null text of its own keeps Spark from reading "" as null too.
CSV_READING = {**CSV_FORMAT, "nullValue": "\u0001", "multiLine": "true", "mode": "FAILFAST"}

# Declared layouts of the code tables, so reading them needs no schema inference.
CODE_TABLE_SCHEMAS = {
    "codigo_rede": "ID_tipo_rde bigint, Rede string",
    "codigo_presenca": "ID_presenca bigint, Descricao string",
    "codigo_alfabetizado": "id_alfabetizado bigint, descricao string",
    "codigo_preenchimento": "id_preenchimento bigint, descricao string",
    "codigo_uf": "id_uf bigint, sigla string, nome string, regiao string",
    "municipios": "municipio_id bigint, Municipio string, UF string",
}


def table_path(folder: str, name: str) -> str:
    """Location of table `name` in a folder of tables stored as `<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table (a file or a folder of files) from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, fmt: str, options: dict[str, str] | None = None, path: str | None = None,
               schema: T.StructType | str | None = None) -> DataFrame:
    """Read a whole table through any Spark data source.

    The source is configuration: `parquet`, `orc` or `csv` with a path, `jdbc`
    or a warehouse connector with its options.  Connectors whose jars are not
    on the classpath fail when the scan is planned, as does a path without a
    table.  `schema` declares column types for formats that don't store them.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def scan_parquet_prefix(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Every Parquet file under `folder` as one table, columns aligned by name.

    Files with fewer columns get nulls for the missing ones.  A missing or empty
    folder yields no rows, typed by `schema` when given.  With `schema`, its
    columns come first, in its order and types, followed by any extra columns.
    """
    reader = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
    try:
        df = reader.parquet(folder)
        df.schema  # resolves the file listing; an empty folder fails here
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema or T.StructType([]))
    if schema is not None:
        extra = [c for c in df.columns if c not in schema.fieldNames()]
        df = df.select(
            *[df[f.name].cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
              for f in schema.fields],
            *extra,
        )
    return df


CODE_TABLE_SCHEMA = "ID_tipo_rde bigint, Rede string"


def scan_code_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a code table from UTF-8 CSV with a header line and quoted fields."""
    return spark.read.schema(schema).options(**CSV_READING).csv(path)


def read_code_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a code table, kept as `parquet` or `csv`, under its declared layout."""
    if fmt == "csv":
        return scan_code_table(spark, f"{folder.rstrip('/')}/{name}.csv", CODE_TABLE_SCHEMAS[name])
    return spark.read.schema(CODE_TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def load_code_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> CodeTables:
    """The network, flag and municipality code tables of a folder, for decoding students."""
    return CodeTables.build(
        rede=read_code_table(spark, folder, "codigo_rede", fmt),
        presenca=read_code_table(spark, folder, "codigo_presenca", fmt),
        alfabetizado=read_code_table(spark, folder, "codigo_alfabetizado", fmt),
        preenchimento=read_code_table(spark, folder, "codigo_preenchimento", fmt),
        municipios=read_code_table(spark, folder, "municipios", fmt),
    )


# Per code table: the columns of its key and label, then those of state and region, if any.
CODE_COLUMNS = {
    "codigo_uf": ("sigla", "nome", None, "regiao"),
    "municipios": ("municipio_id", "Municipio", "UF", None),
    "codigo_rede": ("ID_tipo_rde", "Rede", None, None),
    "codigo_presenca": ("ID_presenca", "Descricao", None, None),
    "codigo_alfabetizado": ("id_alfabetizado", "descricao", None, None),
    "codigo_preenchimento": ("id_preenchimento", "descricao", None, None),
}


def code_entries(spark: SparkSession, folder: str, fmt: str = "csv") -> DataFrame:
    """All code tables of a folder in one: table_name, code, label, uf, regiao; repeated keys are an error."""
    tables = {f"{name}.{fmt}": (read_code_table(spark, folder, name, fmt), columns[0]) for name, columns in CODE_COLUMNS.items()}
    parts = []
    for name, table in check_reference_tables(tables).items():
        name = name.removesuffix(f".{fmt}")
        columns = [F.col(c) if c else F.lit(None) for c in CODE_COLUMNS[name]]
        parts.append(table.select(F.lit(name).alias("table_name"), *[c.cast("string").alias(n) for c, n in zip(columns, ["code", "label", "uf", "regiao"], strict=True)]))
    return reduce(DataFrame.unionByName, parts)
