"""Sinks for published tables: a SQL database or a folder."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from eyescreen.sources.tables import Table


class SummaryStore(Protocol):
    has_list_columns: bool

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table ``name`` with ``rows``."""

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``."""


class FolderStore:
    """Stores one Parquet :class:`Table` per name under a folder. Overwrites are atomic."""

    has_list_columns = True

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def replace(self, name: str, rows: DataFrame) -> None:
        Table(self._spark, f"{self._folder}/{name}").replace(rows)

    def read(self, name: str) -> DataFrame:
        return Table(self._spark, f"{self._folder}/{name}").read()


class JdbcStore:
    """Stores tables in a SQL database, which must be reachable from every executor.

    ``options`` are Spark's JDBC options, such as ``user``, ``password`` and ``batchsize``. Overwrites are not atomic:
    a table is dropped and reloaded, so it is incomplete during the write and, after a failure, until the job is rerun.
    """

    has_list_columns = False

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self._spark = spark
        self._options = {**(options or {}), "url": url}
        self._max_connections = max_connections

    def replace(self, name: str, rows: DataFrame) -> None:
        options = {
            "numPartitions": self._max_connections,
            **self._options,
            "dbtable": name,
        }
        rows.write.format("jdbc").options(**options).mode("overwrite").save()

    def read(self, name: str, **partition_options: str | int) -> DataFrame:
        """Pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` to read in parallel."""
        return (
            self._spark.read.format("jdbc")
            .options(**{**self._options, **partition_options, "dbtable": name})
            .load()
        )


def open_store(
    spark: SparkSession, destination: str, options: Mapping[str, str] | None = None
) -> SummaryStore:
    """Return a :class:`JdbcStore` for a ``jdbc:`` URL, or a :class:`FolderStore` for a path."""
    if destination.startswith("jdbc:"):
        return JdbcStore(spark, destination, options)
    return FolderStore(spark, destination)
