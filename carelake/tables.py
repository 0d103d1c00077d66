"""The immutable bundle of the seven entity tables, and how to read it.

A change job never edits a table in place: it takes a ``Tables`` snapshot and
returns a new one, so every step is a pure DataFrame-to-DataFrame function
that Catalyst can plan as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from carelake.schema import ENTITY_TABLES


@dataclass(frozen=True)
class Tables:
    users: DataFrame
    caregivers: DataFrame
    members: DataFrame
    addresses: DataFrame
    jobs: DataFrame
    applications: DataFrame
    appointments: DataFrame

    def with_tables(self, **changed: DataFrame) -> "Tables":
        """A new snapshot with some tables swapped out."""
        return replace(self, **changed)

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def table_path(path: str, name: str) -> str:
    """Location of one table under a snapshot directory."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(path, name))


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Lazily scan the seven entity tables stored as Parquet under ``path``."""
    return Tables(**{name: read_table(spark, path, name) for name in ENTITY_TABLES})
