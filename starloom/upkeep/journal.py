"""The journal of all delivered sales lines, which grows by a few small files every hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import utc_date
from starloom.functions.money import total
from starloom.operators.joins import broadcast_if_small, lookup
from starloom.plans.cleansing import cleanse_sales
from starloom.sources.scratch import written
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

JOURNAL_TABLE = "crm_sales_journal"
TARGET_FILE_BYTES = 128 * 2**20
# Deliveries with more lines than this are split across multiple write tasks.
LINES_PER_FILE = 4_000_000


def append_deliveries_to_journal(warehouse: Warehouse, deliveries: DataFrame) -> Table:
    """Cleanse raw deliveries and append their lines to the journal, which is partitioned by ``delivery_date``.

    Each delivery is written to its own files, as if appended separately, so a backlog can be loaded in one job.
    """
    lines = cleanse_sales(deliveries).withColumn(
        "delivery_date", utc_date(F.col("delivered_ts"))
    )
    # A task writes one file per date, so deliveries on the same date are assigned to different tasks.
    num_tasks = F.ceil(F.count("*") / LINES_PER_FILE)
    range_end = F.sum(num_tasks).over(
        Window.partitionBy("delivery_date").orderBy("delivered_ts")
    )
    task_ranges = lines.groupBy("delivery_date", "delivered_ts").agg(
        num_tasks.alias("tasks"), range_end.alias("end")
    )
    task_ranges = broadcast_if_small(task_ranges.drop("delivery_date"))
    partition_id = (
        F.col("end") - 1 - F.pmod(F.xxhash64(*lines.columns), "tasks")
    ).cast("int")
    repartitioned_df = lookup(lines, task_ranges, ["delivered_ts"]).repartitionById(
        task_ranges.agg(F.max("end")).first()[0] or 1, partition_id
    )
    journal = warehouse.table(
        "silver", JOURNAL_TABLE, lines.schema, partition_by="delivery_date"
    )
    journal.append(repartitioned_df, as_arranged=True)
    return journal


def compact_journal(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each date partition into as few files as ``target_file_bytes`` allows, and return per-date statistics."""
    journal = warehouse.stored_table("silver", JOURNAL_TABLE)
    journal.read_for_update()
    stats_before = written(
        journal.file_totals().toDF("delivery_date", "files_before", "bytes_before")
    )
    journal.compact(target_file_bytes)
    stats_after = journal.file_totals().select(
        "delivery_date", F.col("files").alias("files_after")
    )
    lines_by_date = journal.read().groupBy("delivery_date")
    daily_totals = lines_by_date.agg(
        F.count_distinct("delivered_ts").alias("deliveries"),
        F.count("*").alias("line_count"),
        total("sls_sales").alias("sales_amount"),
    )
    return daily_totals.join(stats_before, "delivery_date").join(
        stats_after, "delivery_date"
    )
