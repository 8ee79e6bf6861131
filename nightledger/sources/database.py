"""Read source tables from a relational database in parallel over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from numbers import Number

from pyspark.sql import DataFrame, SparkSession

from nightledger.model import Dimension


@dataclass(frozen=True)
class Database:
    """JDBC reader for one database schema. The JDBC driver must be on Spark's classpath.

    Each read is partitioned into at most ``connections`` key ranges. Spark pushes the extract's
    filter and projection down to each range query, so only changed rows and keys are transferred.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = "info"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def source(self, dimension: Dimension) -> DataFrame:
        """Read the source table with the same name as the dimension."""
        table = f"{_sql_identifier(self.schema)}.{_sql_identifier(dimension.name)}"
        key = _sql_identifier(dimension.source_key)
        return self._read(
            table, key_range_predicates(key, self._range_starts(table, key))
        )

    def _range_starts(self, table: str, key: str) -> list[object]:
        """Return split points for evenly sized partitions, ordered by the database's collation."""
        if self.connections < 2:
            return []
        ntile_query = (
            f"SELECT {key}, NTILE({self.connections}) OVER (ORDER BY {key}) AS tile "
            f"FROM {table} WHERE {key} IS NOT NULL"
        )
        bounds_query = f"(SELECT tile, MIN({key}) AS first_key FROM ({ntile_query}) tiles GROUP BY tile) starts"
        sorted_bounds = sorted(
            self._read(bounds_query).collect(), key=lambda row: row[0]
        )
        return list(dict.fromkeys(first_key for _, first_key in sorted_bounds))[1:]

    def _read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


def key_range_predicates(key: str, split_points: Sequence[object]) -> list[str] | None:
    """Build SQL predicates that assign each row, including null keys, to exactly one partition."""
    if not split_points:
        return None
    bounds = [_sql_literal(point) for point in split_points]
    return [
        f"({key} < {bounds[0]} OR {key} IS NULL)",
        *(f"({key} >= {low} AND {key} < {high})" for low, high in pairwise(bounds)),
        f"({key} >= {bounds[-1]})",
    ]


def _sql_identifier(name: str) -> str:
    """Quote an identifier only if needed, so plain names get the database's default case folding."""
    return (
        name
        if name.isascii() and name.isidentifier()
        else '"' + name.replace('"', '""') + '"'
    )


def _sql_literal(value: object) -> str:
    return (
        str(value)
        if isinstance(value, Number)
        else "'" + str(value).replace("'", "''") + "'"
    )
