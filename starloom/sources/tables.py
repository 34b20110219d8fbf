"""Parquet tables in the Spark catalog and their write operations. Each table supports one writer at a time.

A table's folder contains a few data directories (*slots*) and *state* metadata recording its schema and active slot.
New data is written to an inactive slot and the state is updated only once the write completes, so a failed load leaves
the previous data readable. The state is all that another catalog needs to register the table.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.operators.joins import broadcast_if_small, lookup
from starloom.schemas import DEFAULT
from starloom.session import setting
from starloom.sources.folders import Folder, ManagedFolder

# Metadata names: the current state in a table's or view's folder, and the rollback states in a layer's folder.
STATE, SAVEPOINT = "state", "savepoint"

# The partition overwrite mode is a session setting shared across threads, so changing it requires a lock.
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_OVERWRITE_MODE_LOCK = Lock()
_SLOT, _STAGING = "rows-", "staging"
# Marker in a staging folder, set once all rows are staged and cleared once they are committed to the table.
_PENDING = "pending"
# Optional column that assigns each staged row to an output file within its partition.
_FILE_COLUMN = "_file"


class TableNotEmptyError(RuntimeError):
    """Raised when a load requires an empty table but the table already has rows."""


class StagedWrite(NamedTuple):
    """A completed write to an inactive slot, not yet visible to readers."""

    slot: int
    row_count: int


def unregister_relation(spark: SparkSession, name: str) -> None:
    """Drop a view or an external table from the catalog without modifying any files."""
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type not in ("VIEW", "EXTERNAL"):
        raise ValueError(f"{name} is a managed table that the warehouse did not create")
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def truncate_earlier_states(spark: SparkSession, folder: Folder) -> None:
    """Truncate the inactive slots and staging folders of a table or view, keeping only the active data."""
    active_dir = f"{_SLOT}{(folder.read_note(STATE) or {}).get('slot')}"
    inactive_dirs = [
        name for name in folder.names() if name.startswith(_SLOT) and name != active_dir
    ]
    for name in [
        *inactive_dirs,
        *(f"{_STAGING}/{name}" for name in folder.child(_STAGING).names()),
    ]:
        spark.range(0).write.parquet(f"{folder.uri}/{name}", mode="overwrite")


@dataclass(frozen=True)
class Table:
    """An external Parquet table in its ``layer`` folder. ``partition_by`` must be the last column of ``schema``.

    Input columns are matched to the schema by name, and extra columns are ignored.
    """

    spark: SparkSession
    name: str
    layer: Folder
    schema: StructType
    partition_by: str | None = None
    comment: str = ""

    @property
    def path(self) -> str:
        """The URI of the active slot."""
        return self._slot(self.state()["slot"]).uri

    def state(self) -> dict | None:
        """Return the stored table state, or None if the folder does not contain a table."""
        state = self._folder.read_note(STATE)
        return state if state and "slot" in state else None

    def as_stored(self, state: dict | None = None) -> "Table":
        """Return a copy with the schema, partitioning and comment from ``state`` (the stored state by default)."""
        state = state or self.state()
        schema = StructType.fromJson(state["schema"])
        return replace(
            self,
            schema=schema,
            partition_by=state["partition_by"],
            comment=state["comment"],
        )

    def create_if_missing(self) -> "Table":
        """Register the table if it is not in the catalog, restoring it from its stored state or creating it empty."""
        if not self.spark.catalog.tableExists(self.name):
            if state := self.state():
                self.as_stored(state).enter(state["slot"])
            else:
                self.reset()
        return self

    def reset(self) -> "Table":
        """Recreate the table with the declared schema and no rows."""
        self.switch_to(
            self.prepare(self._no_rows()).slot if self._folder.exists() else 0
        )
        return self

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame, *, as_arranged: bool = False) -> int:
        """Append ``df`` and return the number of rows written. Set ``as_arranged`` to skip rebalancing."""
        return self._insert(df if as_arranged else self._arranged(df), overwrite=False)

    def load_if_empty(self, df: DataFrame) -> int:
        """Load ``df`` if the table is empty; otherwise raise :class:`TableNotEmptyError` without writing."""
        if not self.read().isEmpty():
            raise TableNotEmptyError(f"{self.name} already holds rows")
        return self.append(df)

    def replace(self, df: DataFrame) -> int:
        """Atomically replace all rows and return the new row count. ``df`` may be derived from the table itself."""
        staged_write = self.prepare(df)
        self.switch_to(staged_write.slot)
        return staged_write.row_count

    def prepare(self, df: DataFrame) -> StagedWrite:
        """Stage a :meth:`replace` by overwriting a slot that is neither active nor referenced by a savepoint."""
        reserved_slots = {
            state["slot"] for state in (self.state(), self._saved_state()) if state
        }
        slot = next(slot for slot in count() if slot not in reserved_slots)
        observation = Observation()
        output_df = self._arranged(self._declared(df)).observe(
            observation, F.count("*").alias("rows")
        )
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self._slot(slot).uri, mode="overwrite", partitionBy=self.partition_by
        )
        return StagedWrite(slot, observation.get["rows"])

    def switch_to(self, slot: int) -> None:
        """Commit a :meth:`replace` by activating ``slot``, whose data must match the declared schema."""
        for staging in self._pending():
            staging.write_note(_PENDING, None)
        layout = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "comment": self.comment,
        }
        self._folder.write_note(STATE, layout | {"slot": slot})
        self.enter(slot)

    def enter(self, slot: int) -> None:
        """Register the table in the catalog with the declared schema, pointing at ``slot``. No files are modified."""
        spark, folder = self.spark, self._slot(slot)
        layout = f"{self.schema.simpleString()} by {self.partition_by}"
        if spark.catalog.tableExists(self.name):
            table_info = json.loads(
                spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
            )
            if table_info.get("table_properties", {}).get("layout") == layout:
                if table_info["location"].endswith(f"/{_SLOT}{slot}"):
                    return
                if not self.partition_by:
                    spark.sql(
                        f"ALTER TABLE {self.name} SET LOCATION :path",
                        args={"path": folder.uri},
                    )
                    return
            unregister_relation(spark, self.name)
        spark.sql(
            f"""CREATE TABLE {self.name} ({", ".join(map(_column_ddl, self.schema))}) USING parquet
                {f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""}
                LOCATION :path COMMENT :comment TBLPROPERTIES (layout = :layout)""",
            args={"path": folder.uri, "comment": self.comment, "layout": layout},
        )
        if self.partition_by and folder.exists():
            spark.catalog.recoverPartitions(self.name)

    def replace_partition(self, df: DataFrame, partition_value: str | None) -> None:
        """Overwrite one partition, identified by its value as a string. ``df`` may omit the partition column."""
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({self.partition_by} = :value) SELECT * FROM {{rows}}",
            args={"value": partition_value},
            rows=df.select(*self.schema.names[:-1]),
        )

    def read_for_update(self) -> DataFrame:
        """Pick up any replacement by another application, complete any interrupted :meth:`rewrite`, then read."""
        state = self.state()
        stored_table = self.as_stored(state)
        stored_table.enter(state["slot"])
        for staging in self._pending():
            stored_table._apply(staging)
        return self.read()

    def rewrite(self, df: DataFrame, partitions: Sequence[str | None] = ()) -> None:
        """Write back rows derived from :meth:`read_for_update`, with no data loss if interrupted at any point.

        For a partitioned table, this overwrites the partitions present in ``df`` and those listed as strings in
        ``partitions``. All rows are written to a staging folder first. A failure before staging completes leaves the
        table unchanged, and a later one is recovered by the next update. For an unpartitioned table, this is
        equivalent to :meth:`replace`.
        """
        if not self.partition_by:
            self.replace(df)
            return
        if self._saved_state() == self.state():
            # Partitions are overwritten in place, so copy the table to another slot to preserve the savepoint.
            self.replace(self.read())
        staging = ManagedFolder(self.spark, self._folder.child(_STAGING).uri)
        observation = Observation()
        partition_values = F.collect_set(
            F.array(F.col(self.partition_by).cast("string"))
        ).alias("values")
        staged_df = self._declared(
            df.observe(observation, partition_values),
            *{_FILE_COLUMN}.intersection(df.columns),
        )
        staged_df.write.parquet(f"{staging.uri}/rows")
        staging.write_note(
            _PENDING,
            {
                "emptied": list(
                    set(partitions) - {value for (value,) in observation.get["values"]}
                )
            },
        )
        self._apply(staging)
        staging.remove()

    def merge(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``keys``. Null keys never match.

        Only partitions that gain or lose a row are rewritten. ``df`` is read several times.
        """
        self.rewrite(*self.prepare_merge(df, keys))

    def prepare_merge(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, list[str | None]]:
        """Return the affected partitions' merged rows and values, which :meth:`merge` passes to :meth:`rewrite`."""
        target_df = self.read_for_update()
        keys_df = broadcast_if_small(df.select(*keys).distinct())
        partitions = []
        if self.partition_by:
            matched_df = lookup(target_df, keys_df, keys, "semi").select(
                self.partition_by
            )
            partitions = self._partitions_of(
                matched_df.union(df.select(self.partition_by))
            )
            target_df = target_df.filter(self.in_partitions(partitions))
        return (
            lookup(target_df, keys_df, keys, "anti").unionByName(
                df.select(*self.schema.names)
            ),
            partitions,
        )

    def in_partitions(self, partitions: Sequence[str | None]) -> Column:
        """Return whether a row's partition value, as a string, is in ``partitions``. The result is never null."""
        is_listed = (
            F.col(self.partition_by)
            .cast("string")
            .isin([value for value in partitions if value is not None])
        )
        return F.coalesce(is_listed, F.lit(None in partitions))

    def file_totals(self) -> DataFrame:
        """Return the number of non-empty data ``files`` in each partition and their total size in ``bytes``."""
        files_df = (
            self.read()
            .select(self.partition_by, "_metadata.file_name", "_metadata.file_size")
            .distinct()
        )
        return files_df.groupBy(self.partition_by).agg(
            F.count("*").alias("files"), F.sum("file_size").alias("bytes")
        )

    def compact(self, target_file_bytes: int) -> None:
        """Compact partitions that have more files than needed at ``target_file_bytes`` each. Rows are unchanged."""
        table_df = self.read_for_update()
        partition = F.struct(self.partition_by).alias("_partition")
        files_needed = F.ceil(F.col("bytes") / target_file_bytes).alias("_needed")
        fragmented_df = broadcast_if_small(
            self.file_totals()
            .filter(F.col("files") > files_needed)
            .select(partition, files_needed)
        )
        if partitions := self._partitions_of(fragmented_df.select("_partition.*")):
            row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(
                "_lot"
            )
            df = table_df.filter(self.in_partitions(partitions)).select(
                "*", partition, row_hash
            )
            self.rewrite(
                lookup(df, fragmented_df, ["_partition"]).withColumn(
                    _FILE_COLUMN, F.pmod("_lot", "_needed")
                )
            )

    @property
    def _own_name(self) -> str:
        return self.name.rpartition(".")[2]

    @property
    def _folder(self) -> Folder:
        return self.layer.child(self._own_name)

    def _slot(self, slot: int) -> Folder:
        return self._folder.child(f"{_SLOT}{slot}")

    def _saved_state(self) -> dict | None:
        return (self.layer.read_note(SAVEPOINT) or {}).get(self._own_name)

    def _pending(self) -> list[Folder]:
        root = self._folder.child(_STAGING)
        return [
            staging
            for staging in map(root.child, root.names())
            if staging.read_note(_PENDING)
        ]

    def _partitions_of(self, df: DataFrame) -> list[str | None]:
        return [
            value
            for (value,) in df.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    def _apply(self, staging: Folder) -> None:
        df = self.spark.read.parquet(f"{staging.uri}/rows")
        df = (
            df.repartition(self.partition_by, _FILE_COLUMN)
            if _FILE_COLUMN in df.columns
            else self._arranged(df)
        )
        with _OVERWRITE_MODE_LOCK, setting(self.spark, _OVERWRITE_MODE, "dynamic"):
            self._insert(df, overwrite=True)
        for value in staging.read_note(_PENDING)["emptied"]:
            self.replace_partition(self._no_rows(), value)
        staging.write_note(_PENDING, None)

    def _declared(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        target_schema = StructType(
            [*self.schema.toNullable(), *(df.schema[name] for name in extra_columns)]
        )
        return df.select(*target_schema.names).to(target_schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid small files, while splitting partitions too large for one task."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _insert(self, df: DataFrame, *, overwrite: bool) -> int:
        observation = Observation()
        observed_df = df.select(*self.schema.names).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.insertInto(self.name, overwrite=overwrite)
        return observation.get["rows"]

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select(
            *(F.lit(None).cast(c.dataType).alias(c.name) for c in self.schema)
        )


def _column_ddl(column: StructField) -> str:
    default_clause = (
        f" DEFAULT {column.metadata[DEFAULT]}" if DEFAULT in column.metadata else ""
    )
    return f"`{column.name}` {column.dataType.simpleString()}{default_clause}"
