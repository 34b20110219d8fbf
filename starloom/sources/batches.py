"""Streaming sink tables, partitioned by micro-batch.

Each micro-batch writes only its own rows to a dedicated partition. Write cost is therefore independent of table size,
and writes are idempotent: a batch replayed after a crash overwrites its own partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from starloom.sources.warehouse import Warehouse


class BatchLog:
    """A table of the rows added by each micro-batch, partitioned by ``batch_id``."""

    def __init__(
        self, warehouse: Warehouse, layer: str, name: str, schema: StructType
    ) -> None:
        table_schema = StructType([*schema, StructField("batch_id", LongType())])
        self._table = warehouse.table(
            layer, name, table_schema, partition_by="batch_id"
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the partition for ``batch_id`` with ``rows``."""
        self._table.replace_partition(rows.hint("rebalance"), str(batch_id))

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by one batch."""
        return self._table.read().filter(F.col("batch_id") == batch_id).drop("batch_id")

    def read(self, *, before: int | None = None) -> DataFrame:
        """Read the current table, or a snapshot of it ``before`` the given batch ID."""
        return self._batches(before).drop("batch_id")

    def _batches(self, before: int | None) -> DataFrame:
        df = self._table.read_for_update()
        return df if before is None else df.filter(F.col("batch_id") < before)


class UpsertTable(BatchLog):
    """A merge-on-read table that exposes the latest row per key. Keys must be unique within a batch.

    Batches are stored in the table ``<name>_changes``, and the view ``name`` exposes the merged result. Columns in
    ``only_if_restated`` keep their previous value unless the new row has ``restated`` set, so a batch can apply a
    partial update without reading the existing row.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        only_if_restated: Sequence[str] = (),
    ) -> None:
        flag_fields = (
            [StructField("restated", BooleanType())] if only_if_restated else []
        )
        super().__init__(
            warehouse, layer, f"{name}_changes", StructType([*schema, *flag_fields])
        )
        latest_exprs = {
            column: f"max_by({column}, batch_id)" for column in schema.names
        } | {key: key for key in keys}
        latest_exprs |= {
            column: f"{latest_exprs[column]} FILTER (WHERE restated)"
            for column in only_if_restated
        }
        select_list = ", ".join(
            f"{expr} AS {column}" for column, expr in latest_exprs.items()
        )
        self._latest_sql = (
            f"SELECT {select_list} FROM {{changes}} GROUP BY {', '.join(keys)}"
        )
        warehouse.publish_view(
            layer, name, self._latest_sql.format(changes=self._table.name)
        )

    def read(self, *, before: int | None = None) -> DataFrame:
        """Read the latest row per key, optionally using only the batches ``before`` the given batch ID."""
        return self._table.spark.sql(self._latest_sql, changes=self._batches(before))

    def compact(self) -> None:
        """Drop superseded rows. The stream must be stopped. The last batch is excluded because it may be replayed."""
        batch_ids = sorted(
            self._batches(None).agg(F.collect_set("batch_id")).first()[0]
        )
        if len(batch_ids) > 2:
            merged_df = self.read(before=batch_ids[-1]).selectExpr(
                "*", "true AS restated", f"{batch_ids[-2]} AS batch_id"
            )
            self._table.rewrite(
                merged_df, [str(batch_id) for batch_id in batch_ids[:-1]]
            )
