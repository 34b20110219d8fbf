"""SQL for the fact view: silver sales with the surrogate keys of both dimensions.

A view cannot materialize a dimension or measure its size up front, so this query avoids joining the dimensions.
Dimension rows are numbered by natural key first, so each member has a contiguous range of surrogate keys that can be
derived from counts over the key columns. Each sales line is joined to a range and then exploded to one row per key.

- Products are sampled by hash on each read, up to the broadcast limit, and broadcast. Only sales lines for the
  remaining products go through a shuffle join.
- The joins are written so that adaptive query execution can always split a skewed customer or product.
- Each task builds a hash table from its ranges and probes it with sales lines, which are never sorted or buffered.
- Sales lines with a null natural key are salted across all tasks.
- Very large key ranges are split into chunks, and the member's sales lines are replicated to each chunk's task.
"""

from pyspark.sql import SparkSession

from starloom.operators.joins import (
    ROW_BYTES,
    get_broadcast_limit,
    skew_join_condition_sql,
)
from starloom.operators.ordering import get_boundary_count, key_ranges_sql
from starloom.session import get_shuffle_partitions

KEYS_PER_PIECE = 2**12
# Maximum number of members salted across tasks, largest first. The chunks of any other member stay in one task.
SPREAD_MEMBERS = 64
# In-memory size of a chunk, excluding its member's natural key string.
_PIECE_BYTES = ROW_BYTES + 3 * 8

# Row counts for each dimension, grouped by the columns that order its surrogate keys. Only duplicate keys fan out.
_CUSTOMER_MEMBERS_SQL = """
    SELECT cst_id AS member, sum(coalesce(records, 1)) AS copies
    FROM {crm_cust_info}
    LEFT JOIN (
        SELECT cid, greatest(count_if(is_person), 1) * greatest(count_if(NOT is_person), 1) AS records
        FROM (SELECT cid, true AS is_person FROM {erp_cust_az12} UNION ALL SELECT cid, false FROM {erp_loc_a101})
        GROUP BY cid
        HAVING records > 1) ON greatest(cid, cid) = cst_key
    GROUP BY cst_id"""
_PRODUCT_MEMBERS_SQL = """
    SELECT prd_start_dt, prd_key AS member, count(*) AS copies
    FROM {crm_prd_info}
    LEFT JOIN {erp_px_cat_g1v2} ON id = cat_id
    WHERE prd_end_dt IS NULL
    GROUP BY ALL"""


def keyed_sales_sql(spark: SparkSession) -> str:
    """Build SQL for the sales columns plus ``product_key`` and ``customer_key``, with ``{table}`` placeholders."""
    sales_sql = "TABLE {crm_sales_details}"
    product_join_sql = _surrogate_key_join_sql(
        spark,
        sales_sql,
        "sls_prd_key",
        _PRODUCT_MEMBERS_SQL,
        ["prd_start_dt"],
        "product_key",
        broadcast=True,
    )
    return _surrogate_key_join_sql(
        spark,
        product_join_sql,
        "sls_cust_id",
        _CUSTOMER_MEMBERS_SQL,
        [],
        "customer_key",
        broadcast=False,
    )


def _surrogate_key_join_sql(
    spark: SparkSession,
    lines: str,
    referring: str,
    members: str,
    leading: list[str],
    key: str,
    *,
    broadcast: bool,
) -> str:
    """Build SQL that adds the surrogate ``key`` to ``lines``, numbering ``members`` by ``leading``, then natural key.

    The shuffle join is on the natural key and a salt (``_lane``), which is 0 except for null keys and salted members.
    With ``broadcast``, only lines whose members are salted or exceed the broadcast limit are shuffled.
    """
    num_partitions = get_shuffle_partitions(spark)

    def is_broadcast_sql(natural_key: str) -> str:
        size_sql = f"SELECT coalesce(sum({_PIECE_BYTES} + octet_length(member)), 1) FROM _members"
        return f"""({natural_key} IS NULL OR pmod(xxhash64({natural_key}), ({size_sql})) < {get_broadcast_limit(spark)}
                    AND try_element_at((TABLE _spread), {natural_key}) IS NULL)"""

    explode_keys_sql = f"explode_outer(sequence(_first, _last)) AS {key}"
    broadcast_join_sql = f"""
        SELECT /*+ BROADCAST(_sent) */ _staying.*, {explode_keys_sql}
        FROM (SELECT * FROM ({lines}) WHERE {is_broadcast_sql(referring)}) AS _staying
        LEFT JOIN (SELECT * FROM _pieces WHERE {is_broadcast_sql("member")}) AS _sent ON member = {referring}
        UNION ALL"""
    return f"""
        WITH _members AS ({members}),
        _spread AS (
            SELECT map_from_entries(collect_list(struct(member, least((copies - 1) DIV {KEYS_PER_PIECE} + 1, {num_partitions}))))
            FROM (
                SELECT member, max(copies) AS copies
                FROM _members
                WHERE copies > {KEYS_PER_PIECE} AND greatest(member, member) IS NOT NULL
                GROUP BY member
                ORDER BY copies DESC, member
                LIMIT {SPREAD_MEMBERS})),
        _pieces AS (
            SELECT member, _first, least(_first + {KEYS_PER_PIECE - 1}, last_key) AS _last,
                   _piece % coalesce(try_element_at((TABLE _spread), member), 1) AS _piece_lane
            FROM ({key_ranges_sql("_members", [*leading, "member"], get_boundary_count(spark))})
            LATERAL VIEW posexplode(sequence(first_key, last_key, {KEYS_PER_PIECE})) AS _piece, _first),
        _lines AS (
            SELECT *, explode(if(
                {referring} IS NULL,
                array(pmod(xxhash64(sls_ord_num, sls_order_dt, sls_sales), {8 * num_partitions})),
                sequence(0, coalesce(try_element_at((TABLE _spread), {referring}), 1) - 1))) AS _lane
            FROM ({lines})
            {f"WHERE NOT {is_broadcast_sql(referring)}" if broadcast else ""})
        {broadcast_join_sql if broadcast else ""}
        SELECT /*+ SHUFFLE_HASH(_pieces) */ _lines.* EXCEPT (_lane), {explode_keys_sql}
        FROM _lines
        LEFT JOIN _pieces ON {skew_join_condition_sql("member", referring)} AND _piece_lane = _lane"""
