"""Validity date checks for the raw CRM product versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.versions import with_end_date


def find_validity_issues(raw_df: DataFrame) -> DataFrame:
    """Find distinct versions with missing or reversed raw dates, or a gap or overlap with the next version."""
    versions = (
        raw_df.dropna(subset="prd_key")
        .select("prd_key", "prd_id", "prd_start_dt", "prd_end_dt")
        .distinct()
    )
    start = F.col("prd_start_dt")
    end = F.col("prd_end_dt")
    offset_days = F.col("days_off")
    expected_end = F.when(start.isNotNull(), F.col("due_end"))
    issue = (
        F.when(start.isNull(), "no_start")
        .when(end < start, "ends_before_start")
        .when(end.isNull() & expected_end.isNotNull(), "left_open")
        .when(offset_days > 0, "overlap")
        .when(offset_days < 0, "gap")
    )
    return (
        with_end_date(
            versions,
            "prd_key",
            "prd_start_dt",
            "due_end",
            ties=["prd_id", "prd_end_dt"],
        )
        .withColumn("days_off", F.datediff(end, expected_end))
        .select(
            *versions.columns,
            F.date_add(expected_end, 1).alias("next_start"),
            issue.alias("issue"),
            offset_days
        )
        .dropna(subset="issue")
    )


def compare_end_date_orderings(raw_df: DataFrame) -> DataFrame:
    """Compare the end dates derived by ordering versions by raw end date and by start date.

    The load orders by start date. Ordering by raw end date sorts the open version first and closes it, making an
    outdated version current; ``current_differs`` flags rows whose current status depends on the ordering.
    """
    versions = raw_df.select(
        "prd_id", "prd_key", "prd_start_dt", F.col("prd_end_dt").alias("raw_end_dt")
    )
    by_raw_end_df = with_end_date(
        versions,
        "prd_key",
        "prd_start_dt",
        "end_by_raw_end",
        dates=["raw_end_dt"],
        ties=["prd_id"],
    )
    # Among identical rows, all but the last were followed by a duplicate. The same row must sort last in both orderings.
    is_last_duplicate = ~F.col("end_by_raw_end").eqNullSafe(
        F.date_sub("prd_start_dt", 1)
    )
    comparison_df = with_end_date(
        by_raw_end_df,
        "prd_key",
        "prd_start_dt",
        "end_by_start",
        ties=["prd_id", "raw_end_dt", is_last_duplicate],
    )
    return comparison_df.withColumn(
        "current_differs", F.isnull("end_by_raw_end") != F.isnull("end_by_start")
    )
