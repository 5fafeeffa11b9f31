"""Load and validate the source tables used by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelflens.session import run_concurrently
from shelflens.sources.schemas import SOURCES, Source, SourceError

CATALOG_TABLES = ("catalog", "brands", "clients")
MARKET_TABLES = ("observations", *CATALOG_TABLES)
PEER_TABLES = ("peers", "clients")
REPORT_TABLES = tuple(role for role in SOURCES if role != "requests")


@dataclass(frozen=True)
class Tables:
    """Source tables conformed to their declared schemas. Tables a job does not use can be omitted."""

    observations: DataFrame | None = None
    catalog: DataFrame | None = None
    brands: DataFrame | None = None
    peers: DataFrame | None = None
    sellers: DataFrame | None = None
    clients: DataFrame | None = None
    channels: DataFrame | None = None
    domains: DataFrame | None = None
    requests: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, *roles: str) -> Tables:
        """Read the tables for ``roles`` (all by default) from ``<data_dir>/<table name>.parquet``."""
        return cls._gather(
            spark, partial(read_table, spark, data_dir), roles or SOURCES
        )

    @classmethod
    def connect(
        cls, spark: SparkSession, table_reader: Callable[[str], DataFrame], *roles: str
    ) -> Tables:
        """Load the tables from any Spark data source.

        ``table_reader`` takes a table name and returns a DataFrame, like ``spark.table``.
        """
        return cls._gather(
            spark,
            lambda role: _conform_to_schema(SOURCES[role], table_reader),
            roles or SOURCES,
        )

    @classmethod
    def _gather(
        cls,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        roles: Iterable[str],
    ) -> Tables:
        dfs = run_concurrently(spark, *(partial(load_table, role) for role in roles))
        return cls(**dict(zip(roles, dfs)))


def table_path(data_dir: str, role: str) -> str:
    """Return the path of a source table: a Parquet file or an optionally partitioned Parquet folder."""
    return f"{data_dir}/{SOURCES[role].name}.parquet"


def read_table(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Read one Parquet source table with its declared schema.

    The stored schema is validated first, because Spark would fill a missing column with nulls and
    metrics would silently be 0. If the schema matches exactly, the second file listing is skipped.
    """
    source = SOURCES[role]
    path = table_path(data_dir, role)
    stored_df = spark.read.parquet(path)
    source.check(stored_df.schema)
    if stored_df.schema == source.schema:
        return stored_df
    return spark.read.schema(source.schema).parquet(path).to(source.schema)


def _conform_to_schema(
    source: Source, table_reader: Callable[[str], DataFrame]
) -> DataFrame:
    df = table_reader(source.name)
    source.check(df.schema)
    cast_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in source.schema
    ]
    return df.selectExpr(*cast_exprs)


def require_unique_ids(tables: Tables, role: str) -> None:
    """Raise ``SourceError`` if the table has duplicate non-null IDs, which would make reports ambiguous."""
    source = SOURCES[role]
    (id_column,) = source.key
    duplicate = (
        getattr(tables, role)
        .dropna(subset=id_column)
        .groupBy(id_column)
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate is not None:
        raise SourceError(
            f"{source.name}: {id_column} {duplicate[id_column]} is repeated on {duplicate['count']} rows"
        )
