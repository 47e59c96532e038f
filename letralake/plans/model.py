"""The literacy model assembled from a folder of source tables.

`LiteracyModel` reads the source tables of one folder lazily and derives the
Silver and Gold frames from them.  Nothing is computed until a frame is
written or collected; each property builds a plan once and reuses it, so a
job touching several facts shares one plan for Silver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from letralake.operators.literacy import (
    SILVER_STUDENT_COLUMNS,
    CodeTables,
    events_as_students,
    parse_events,
    silver_municipalities,
    silver_students,
    silver_targets,
    union_batch_stream,
)
from letralake.operators.star import Facts, build_facts, complete_groups, dimensions, excluded_rows, student_groups
from letralake.session import shared_dir
from letralake.sources.tables import load_code_tables, read_table


class LiteracyModel:
    """Source tables of `folder` and the Silver and Gold frames derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def codes(self) -> CodeTables:
        return load_code_tables(self.spark, self.folder)

    @cached_property
    def parsed_events(self) -> DataFrame:
        """Every event document parsed: arquivo, the twelve fields, corrupt."""
        return parse_events(self.table("eventos_alunos"))

    @cached_property
    def event_students(self) -> DataFrame:
        """Parsable events as student rows, network labels turned into codes."""
        return events_as_students(self.parsed_events, self.codes.rede)

    @cached_property
    def student_input(self) -> DataFrame:
        """Batch students plus every parsable event."""
        return union_batch_stream(self.table("alunos"), self.event_students)

    @cached_property
    def silver(self) -> DataFrame:
        """The Silver student table."""
        return silver_students(self.student_input, self.codes).select(*SILVER_STUDENT_COLUMNS)

    def silver_target(self, name: str) -> DataFrame:
        return silver_targets(self.table(name), self.codes.rede)

    @cached_property
    def municipalities(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return silver_municipalities(self.table("municipios"), self.table("codigo_uf"))

    @cached_property
    def groups(self) -> DataFrame:
        """Student counts per (ano, id_municipio, UF, ID_Rede, Rede), null keys included.

        Computed once and checkpointed to the shared folder: the result is small
        (years x municipalities x networks), every fact and the excluded-row
        count read it, and its lineage back to the student rows is cut.
        """
        shared_dir(self.spark)
        return student_groups(self.silver, self.codes).checkpoint()

    @cached_property
    def counts(self) -> DataFrame:
        """Municipal counts with UF and Rede, before rates and targets."""
        return complete_groups(self.groups)

    def excluded_rows(self) -> int:
        """Silver rows left out of the facts for a missing key."""
        return int(excluded_rows(self.groups).first()[0])

    @cached_property
    def facts(self) -> Facts:
        return build_facts(
            self.counts,
            self.silver_target("meta_alfabetizacao_municipio"),
            self.silver_target("meta_alfabetizacao_uf"),
            self.silver_target("meta_alfabetizacao_brasil"),
        )

    @cached_property
    def rates(self) -> Facts:
        """The three facts without targets (meta null), for analyses that never read them.

        They do not depend on the target tables, so a conflict there does not
        block them.
        """
        return build_facts(self.counts, None, None, None)

    @cached_property
    def dimensions(self) -> dict[str, DataFrame]:
        return dimensions(self.groups)


