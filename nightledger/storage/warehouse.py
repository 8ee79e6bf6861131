"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so data files are immutable. A load writes new folders and then
commits by appending one small record to the load log. The record lists every table's folders and
holds the control tables (watermarks, pending days). Readers use the latest record. A load that
fails before committing leaves only unreferenced folders and is safe to retry.

    <warehouse>/_loads/0000000007.json
    <warehouse>/transactions/<write id>/day=2024-03-29/part-*.parquet
    <warehouse>/cards_history/<write id>/final=true/part-*.parquet

Only one application may write to a warehouse at a time.
"""

from __future__ import annotations

import json
import threading
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.functions.clock import day_of, on_days
from nightledger.operators.rows import quoted, unique_column_name
from nightledger.storage.folder import Folder

MAX_PIECES = 32

_DAY_COLUMN = "day"
_FINAL_COLUMN = "final"
_COMPACTED_PREFIX = "gathered-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_LOADS = 2**26


class SchemaDriftError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    If ``columns`` is omitted, the schema is inferred from the first write. If ``by_day`` is set,
    the table is partitioned by the calendar day of that date or timestamp column.
    """

    name: str
    columns: str | None = None
    by_day: str | None = None


class Snapshot:
    """A view of the warehouse as of one load log record."""

    def __init__(self, root: Folder, record: dict[str, dict]) -> None:
        self.root = root
        self.spark = root.spark
        self._record = record

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._record["tables"]

    def read(
        self, table: Table, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read the table, pruning to the partitions for ``days`` if given."""
        entry = self._entry(table)
        if entry["columns"] is None:
            raise LookupError(f"table {table.name} has not been loaded yet")
        selected_days = None if days is None else set(days)
        folders = [
            name
            for name in entry["folders"]
            if selected_days is None or _parse_partition_date(name) in selected_days
        ]
        paths = [*entry["attached"], *map(self.root.path, folders)]
        if not paths:
            fields = StructType.fromDDL(entry["columns"])
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in fields
            )
            return self.spark.sql("SELECT 1 LIMIT 0").select(*nulls)
        df = self.spark.read.schema(entry["columns"]).parquet(*paths)
        if selected_days is None or not entry["attached"]:
            return df
        day_filter = on_days(table.by_day, selected_days - {None})
        return df.filter(
            day_filter | df[table.by_day].isNull()
            if None in selected_days
            else day_filter
        )

    def read_unsettled(self, table: Table) -> DataFrame:
        """Read the table, excluding rows that ``Load.revise`` has marked as final."""
        folders = [
            name for name in self._entry(table)["folders"] if not _is_final(name)
        ]
        return self._as_if(table, folders=folders).read(table)

    def create_views(self) -> None:
        """Register the current state of each table as a temporary view with the same name."""
        for name in self._record["tables"]:
            self.read(Table(name)).createOrReplaceTempView(name)

    def days(self, table: Table) -> set[date | None]:
        """Return the partition dates the warehouse has written, with ``None`` for undated rows."""
        return {_parse_partition_date(name) for name in self._entry(table)["folders"]}

    def size(self, table: Table, day: date | None) -> int:
        """Return the number of bytes the warehouse has written for a day, without scanning data."""
        folders = self._entry(table)["folders"]
        return sum(
            self.root.size(name)
            for name in folders
            if _parse_partition_date(name) == day
        )

    def latest_writes(self, table: Table) -> dict[date | None, str]:
        """Map each partition date to its latest folder, which changes whenever its rows do."""
        return {
            _parse_partition_date(name): name for name in self._entry(table)["folders"]
        }

    def is_attached(self, table: Table) -> bool:
        """Return whether the table includes external data, which is not partitioned by day."""
        return bool(self._entry(table)["attached"])

    def control(self, name: str) -> dict[str, Any]:
        """Return a control table as a dict, which is empty if no rows have been recorded."""
        return dict(self._record["control"].get(name, {}))

    def _entry(self, table: Table) -> dict[str, Any]:
        default_entry = {"columns": table.columns, "attached": [], "folders": []}
        return self._record["tables"].get(table.name, default_entry)

    def _as_if(self, table: Table, **overrides: Any) -> Snapshot:
        entry = {**self._entry(table), **overrides}
        return Snapshot(self.root, {"tables": {table.name: entry}, "control": {}})


class Load(Snapshot):
    """A transaction whose changes are committed atomically. Reads see its uncommitted writes.

    Different tables may be written from different threads.
    """

    def __init__(self, root: Folder, record: dict[str, dict]) -> None:
        super().__init__(root, _apply_changes(record, _empty_log_record()))
        self.changes = _empty_log_record()

    def create(self, table: Table) -> None:
        """Create a table with its declared schema if it does not exist."""
        if not self.has(table):
            self._update(table)

    def attach(self, table: Table, path: str, columns: str) -> None:
        """Initialize a table from external Parquet data, which is never copied or modified."""
        entry = self._entry(table)
        if entry["folders"] or entry["attached"]:
            raise ValueError(f"{table.name} already holds data")
        self._update(
            table, columns=columns, attached=[Folder(self.spark, path).absolute()]
        )

    def append(self, table: Table, df: DataFrame) -> Snapshot:
        """Append ``df`` to a table and return a snapshot of only the newly written rows.

        Small files are compacted once a partition has more than ``MAX_PIECES`` uncompacted folders.
        Compacted folders are never compacted again, so each row is rewritten at most once.
        """
        added = self._write(table, df)
        folders = self._entry(table)["folders"] + added
        uncompacted = [name for name in folders if f"/{_COMPACTED_PREFIX}" not in name]
        folders_per_day = Counter(map(_parse_partition_date, uncompacted))
        if to_compact := [
            name
            for name in uncompacted
            if folders_per_day[_parse_partition_date(name)] > MAX_PIECES
        ]:
            compaction_df = self._as_if(table, attached=[], folders=to_compact).read(
                table
            )
            folders = [name for name in folders if name not in to_compact]
            folders += self._write(table, compaction_df, _COMPACTED_PREFIX)
        self._update(table, folders=folders)
        return self._as_if(table, attached=[], folders=added)

    def replace(
        self, table: Table, df: DataFrame, days: Collection[date | None] | None = None
    ) -> None:
        """Overwrite the table, or only the partitions for ``days``, even if ``df`` is empty."""
        retained = []
        if days is not None:
            if self.is_attached(table):
                raise ValueError(
                    f"{table.name} holds attached data and must be replaced whole"
                )
            replaced_days = set(days)
            retained = [
                name
                for name in self._entry(table)["folders"]
                if _parse_partition_date(name) not in replaced_days
            ]
        self._update(table, attached=[], folders=retained + self._write(table, df))

    def revise(self, table: Table, df: DataFrame, is_final: Column) -> None:
        """Replace the ``read_unsettled`` rows with ``df``. Final rows are not rewritten again."""
        retained = [name for name in self._entry(table)["folders"] if _is_final(name)]
        df, final_col = self._conform(table, df), unique_column_name(df, _FINAL_COLUMN)
        added = self._write_divided(
            _new_folder(table), df.withColumn(final_col, is_final), final_col
        )
        self._update(table, attached=[], folders=retained + added)

    def record(self, control_table: str, key: object, value: Any) -> None:
        """Upsert one row of a control table. The value must be JSON-serializable."""
        for record in (self._record, self.changes):
            record["control"].setdefault(control_table, {})[str(key)] = value

    def _update(self, table: Table, **fields: Any) -> None:
        entry = {**self._entry(table), **fields}
        self._record["tables"][table.name] = self.changes["tables"][table.name] = entry

    def _write(self, table: Table, df: DataFrame, prefix: str = "") -> list[str]:
        df = self._conform(table, df)
        folder = _new_folder(table, prefix)
        if table.by_day is None:
            df.write.parquet(self.root.path(folder))
            return [folder]
        # Rebalancing avoids small files while still splitting large partitions across tasks.
        rebalanced = df.withColumn(_DAY_COLUMN, day_of(table.by_day)).hint(
            "rebalance", _DAY_COLUMN
        )
        return self._write_divided(folder, rebalanced, _DAY_COLUMN)

    def _write_divided(
        self, folder: str, df: DataFrame, partition_col: str
    ) -> list[str]:
        df.write.partitionBy(partition_col).parquet(self.root.path(folder))
        names = self.root.child(folder).names()
        return [
            f"{folder}/{name}" for name in names if name.startswith(f"{partition_col}=")
        ]

    def _conform(self, table: Table, df: DataFrame) -> DataFrame:
        columns = self._entry(table)["columns"]
        if columns is None:
            self._update(table, columns=_schema_to_ddl(df.schema))
            return df
        expected = StructType.fromDDL(columns)
        if sorted(df.dtypes) != sorted(
            (f.name, f.dataType.simpleString()) for f in expected
        ):
            raise SchemaDriftError(
                f"{table.name} has ({columns}), not ({_schema_to_ddl(df.schema)})"
            )
        return (
            df
            if df.columns == expected.names
            else df.select(*map(quoted, expected.names))
        )


class Warehouse(Snapshot):
    """A warehouse at a storage location. It is created by its first load."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        root = Folder(spark, location)
        self._log = root.child("_loads")
        self._publishing = threading.Lock()
        # Versions are contiguous, so binary search finds the latest without listing the log.
        self._loads = bisect_left(
            range(_MAX_LOADS),
            True,
            key=lambda version: not self._log.has(_record_name(version)),
        )
        latest_json = (
            self._log.read_text(_record_name(self._loads - 1)) if self._loads else None
        )
        super().__init__(
            root, json.loads(latest_json) if latest_json else _empty_log_record()
        )

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Open a transaction and commit its changes if the block exits without an error."""
        base_record = self._record
        load = Load(self.root, base_record)
        yield load
        if not any(load.changes.values()):
            return
        with self._publishing:
            for name in load.changes["tables"]:
                if self._record["tables"].get(name) != base_record["tables"].get(name):
                    raise RuntimeError(
                        f"{name} was changed by another load in the meantime"
                    )
            record = _apply_changes(self._record, load.changes)
            self._log.publish_text(
                _record_name(self._loads), json.dumps(record, indent=1)
            )
            self._record, self._loads = record, self._loads + 1

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes, which may be archived."""
        unused = []
        for name, entry in self._record["tables"].items():
            table_folder = self.root.child(name)
            in_use = {folder.split("/")[1] for folder in entry["folders"]}
            write_ids = table_folder.names() if self.root.has(name) else []
            unused += [
                table_folder.path(write_id)
                for write_id in write_ids
                if write_id not in in_use
            ]
        return unused


def _empty_log_record() -> dict[str, dict]:
    return {"tables": {}, "control": {}}


def _apply_changes(
    record: dict[str, dict], changes: dict[str, dict]
) -> dict[str, dict]:
    control = {name: dict(rows) for name, rows in record["control"].items()}
    for name, rows in changes["control"].items():
        control.setdefault(name, {}).update(rows)
    return {"tables": {**record["tables"], **changes["tables"]}, "control": control}


def _record_name(version: int) -> str:
    return f"{version:010d}.json"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def _new_folder(table: Table, prefix: str = "") -> str:
    return f"{table.name}/{prefix}{uuid4().hex}"


def _is_final(folder: str) -> bool:
    return f"/{_FINAL_COLUMN}" in folder and folder.endswith("=true")


def _parse_partition_date(folder: str) -> date | None:
    """Return a folder's partition date, or ``None`` if it is null or there is no day partition."""
    value = folder.partition(f"/{_DAY_COLUMN}=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)
