"""Market basket analysis. Each order is treated as a set of distinct products, and orders of all sizes are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    build_narrow_edges,
)
from starloom.operators.item_graph import count_neighbours, page_rank
from starloom.operators.joins import lookup
from starloom.operators.projection import union_all
from starloom.session import small_tasks
from starloom.sources.scratch import written


def build_order_baskets(sales: DataFrame) -> Baskets:
    """Build one basket per order from raw or cleansed sales lines, as input for every report in this module."""
    return Baskets.of(sales, "sls_ord_num", "sls_prd_key")


def _with_product_details(itemsets: DataFrame, baskets: Baskets) -> DataFrame:
    """Return each itemset's ``baskets`` count and a sorted ``products`` array of per-product ``name`` and ``baskets``."""
    item_cols = itemsets.drop("baskets").columns
    for item_col in item_cols:
        products = baskets.items.select(
            F.col("item").alias(item_col),
            F.struct("name", "baskets").alias(f"of_{item_col}"),
        )
        itemsets = lookup(itemsets, products, [item_col])
    return itemsets.select(
        F.sort_array(F.array(*(f"of_{item_col}" for item_col in item_cols))).alias(
            "products"
        ),
        "baskets",
    )


def pairs(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    (frequent_pairs,) = find_frequent_itemsets(baskets, min_orders, 2)
    report = _with_product_details(frequent_pairs, baskets).selectExpr(
        "products[0].name AS product_a",
        "products[1].name AS product_b",
        "baskets AS pair_orders",
        "products[0].baskets AS orders_a",
        "products[1].baskets AS orders_b",
    )
    confidence = F.col("pair_orders") / F.col("orders_a")
    lift = (
        F.col("pair_orders")
        * float(baskets.count())
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return report.withColumns({"confidence": confidence, "lift": lift})


def bundles(
    baskets: Baskets,
    max_size: int = 4,
    min_orders: int = 5,
    support_divisor: int = 10_000,
) -> DataFrame:
    """Return frequent itemsets of 2 to ``max_size`` products.

    An itemset must appear in at least ``min_orders`` orders and have a support of at least ``1 / support_divisor``.
    """
    order_count = baskets.count()
    itemsets_by_size = find_frequent_itemsets(
        baskets, max(min_orders, -(-order_count // support_divisor)), max_size
    )
    return union_all(
        _with_product_details(itemsets, baskets) for itemsets in itemsets_by_size
    ).select(
        *(
            F.get("products", index)["name"].alias(f"product_{index + 1}")
            for index in range(max_size)
        ),
        F.size("products").alias("bundle_size"),
        F.col("baskets").alias("order_count"),
        (F.col("baskets") / order_count).alias("support"),
    )


def compute_product_centrality(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree and weighted PageRank in the co-purchase graph."""
    edges = build_narrow_edges(baskets)
    with small_tasks(edges, baskets.wide):
        neighbour_counts = written(count_neighbours(edges, baskets.wide))
    ranked = neighbour_counts.join(
        page_rank(edges, baskets.wide, iterations, damping), "item"
    )
    return ranked.join(baskets.items, "item").selectExpr(
        "name AS product_number", "neighbours", "score"
    )
