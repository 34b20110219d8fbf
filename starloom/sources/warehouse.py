"""A warehouse stored under one root directory, with one catalog namespace per layer."""

import atexit
import re
from collections.abc import Iterable, Mapping
from graphlib import TopologicalSorter
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from starloom.session import run_in_parallel
from starloom.sources.folders import Folder
from starloom.sources.scratch import create_scratch_folder
from starloom.sources.tables import (
    SAVEPOINT,
    STATE,
    Table,
    unregister_relation,
    truncate_earlier_states,
)

LAYERS = ("bronze", "silver", "gold")

# Placeholder for the namespace prefix in stored view definitions.
_PREFIX_PLACEHOLDER = "${prefix}"
_RELATION_PATTERN = rf"_({'|'.join(LAYERS)})\.(\w+)"

_scratch_warehouses: list["Warehouse"] = []


class Warehouse:
    """The tables and views under ``location``, exposed to Spark SQL as ``<prefix>_<layer>.<name>``.

    All data and metadata are stored in the directory. Opening a warehouse registers its tables and views in the
    session catalog under the given prefix. This needs no metastore and does not read or modify any rows.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = "dwh") -> None:
        if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", prefix):
            raise ValueError(
                f"A prefix is a letter followed by letters, digits or underscores, not {prefix!r}"
            )
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.uri
        self.prefix = prefix
        for layer in LAYERS:
            self._create_layer(layer)
        self._enter_stored()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """A new, empty warehouse that lasts until the application ends or calls :func:`drop_scratch_warehouses`."""
        return cls._kept_as_scratch(spark, create_scratch_folder(spark).uri)

    def reopened_scratch(self) -> "Warehouse":
        """Reopen this scratch warehouse from its location under a new prefix, as a later application would."""
        if self not in _scratch_warehouses:
            raise ValueError(f"{self.location} is no scratch warehouse")
        return self._kept_as_scratch(self.spark, self.location)

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace of a layer."""
        return f"{self.prefix}_{layer}"

    def name_of(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.namespace(layer)}.{name}"

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        comment: str = "",
    ) -> Table:
        """Return a table with the given schema, creating it if it does not exist."""
        return self._declare(
            layer, name, schema, partition_by, comment
        ).create_if_missing()

    def empty_table(self, layer: str, name: str, schema: StructType) -> Table:
        """Create or replace a table with the given schema and no rows."""
        return self._declare(layer, name, schema, None).reset()

    def stored_table(self, layer: str, name: str) -> Table | None:
        """Return a table with its last stored schema, or None if the table does not exist."""
        table = self._declare(layer, name, StructType(), None)
        return table.as_stored(state) if (state := table.state()) else None

    def bronze(self, name: str) -> Table:
        """Return the raw table for a feed."""
        return self.table("bronze", name, BRONZE_SCHEMAS[name])

    def silver(self, name: str) -> Table:
        """Return the cleansed table for a feed."""
        return self.table("silver", name, SILVER_SCHEMAS[name])

    def store(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Table:
        """Create or replace a table from a DataFrame."""
        table = self._declare(layer, name, df.schema, partition_by)
        table.replace(df)
        return table

    def store_all(
        self, layer: str, dfs_by_name: Mapping[str, DataFrame]
    ) -> list[Table]:
        """Call :meth:`store` in parallel for several DataFrames, keyed by table name."""
        return run_in_parallel(
            self.spark,
            lambda name: self.store(layer, name, dfs_by_name[name]),
            dfs_by_name,
        )

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a view, which is evaluated on every read."""
        self._enter_view(layer, name, query)
        query_template = re.sub(
            rf"\b{self.prefix}(?={_RELATION_PATTERN})", _PREFIX_PLACEHOLDER, query
        )
        self._folder(layer, name).write_note(STATE, {"view": query_template})

    def read(self, layer: str, name: str) -> DataFrame:
        """Refresh a table or view and return its current rows."""
        self.spark.catalog.refreshTable(self.name_of(layer, name))
        return self.spark.table(self.name_of(layer, name))

    def savepoint(self, layer: str) -> dict[str, dict] | None:
        """Return the states that :meth:`roll_back` would restore, keyed by table name."""
        return self._root.child(layer).read_note(SAVEPOINT)

    def set_savepoint(self, layer: str, table_names: Iterable[str]) -> None:
        """Retain the tables' current states across later loads, unless a savepoint already exists. Copies no data."""
        if not self.savepoint(layer):
            states = {
                name: self._folder(layer, name).read_note(STATE) for name in table_names
            }
            self._root.child(layer).write_note(SAVEPOINT, states)

    def release_savepoint(self, layer: str) -> None:
        """Clear a layer's savepoint, accepting its current data as the last known good state."""
        self._root.child(layer).write_note(SAVEPOINT, None)

    def roll_back(self, layer: str = "silver") -> None:
        """Restore a layer's tables to its savepoint, if one exists. This is a metadata-only operation."""
        for name, state in (self.savepoint(layer) or {}).items():
            self.stored_table(layer, name).as_stored(state).switch_to(state["slot"])
        self.release_savepoint(layer)

    def relations(self) -> list[tuple[str, str]]:
        """List the layer and name of every relation that has a directory."""
        return [
            (layer, name)
            for layer in LAYERS
            for name in self._root.child(layer).names()
        ]

    def truncate_earlier_states(self) -> None:
        """Purge the data of previous table versions. Release any savepoint and finish interrupted rewrites first."""
        run_in_parallel(
            self.spark,
            lambda relation: truncate_earlier_states(
                self.spark, self._folder(*relation)
            ),
            self.relations(),
        )

    @classmethod
    def _kept_as_scratch(cls, spark: SparkSession, location: str) -> "Warehouse":
        warehouse = cls(spark, location, prefix=f"scratch_{uuid4().hex[:16]}")
        _scratch_warehouses.append(warehouse)
        return warehouse

    def _folder(self, layer: str, name: str) -> Folder:
        return self._root.child(f"{layer}/{name}")

    def _declare(
        self,
        layer: str,
        name: str,
        schema: StructType,
        partition_by: str | None,
        comment: str = "",
    ) -> Table:
        ordered_schema = StructType(
            sorted(schema, key=lambda field: field.name == partition_by)
        )
        return Table(
            self.spark,
            self.name_of(layer, name),
            self._root.child(layer),
            ordered_schema,
            partition_by,
            comment,
        )

    def _create_layer(self, layer: str) -> None:
        namespace = self.namespace(layer)
        path = f"{self.location}/{layer}"
        if not self.spark.catalog.databaseExists(namespace):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :path",
                args={"path": path},
            )
            return
        existing_location = self.spark.catalog.getDatabase(namespace).locationUri
        if unquote(existing_location) != unquote(path):
            raise ValueError(
                f"{namespace} belongs to the warehouse at {existing_location}; choose another prefix"
            )

    def _enter_stored(self) -> None:
        views = {}
        for relation in self.relations():
            state = self._folder(*relation).read_note(STATE) or {}
            if "view" in state:
                views[relation] = state["view"]
            elif state:
                self.stored_table(*relation).enter(state["slot"])
        dependencies = {
            view: re.findall(re.escape(_PREFIX_PLACEHOLDER) + _RELATION_PATTERN, query)
            for view, query in views.items()
        }
        for relation in TopologicalSorter(dependencies).static_order():
            if relation in views:
                self._enter_view(
                    *relation, views[relation].replace(_PREFIX_PLACEHOLDER, self.prefix)
                )

    def _enter_view(self, layer: str, name: str, query: str) -> None:
        view = self.name_of(layer, name)
        catalog = self.spark.catalog
        if catalog.tableExists(view) and catalog.getTable(view).tableType != "VIEW":
            unregister_relation(self.spark, view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


@atexit.register
def drop_scratch_warehouses() -> None:
    """Drop this application's scratch warehouses from the catalog. With a metastore, call this before ``stop()``."""
    while _scratch_warehouses:
        warehouse = _scratch_warehouses.pop()
        if warehouse.spark.sparkContext._jsc is not None:
            for layer in LAYERS:
                warehouse.spark.sql(
                    f"DROP DATABASE IF EXISTS {warehouse.namespace(layer)} CASCADE"
                )
