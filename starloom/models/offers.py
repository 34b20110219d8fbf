"""Next-product recommendations for each customer.

The model is a Markov chain over products: the edge between two products is weighted by how often customers first bought
one right after the other. This needs one transition per purchase, not one per pair of a customer's products. Within
this module a product is identified by its popularity rank.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.operators.joins import broadcast_if_small, lookup
from starloom.operators.ordering import with_dense_key, with_previous_values
from starloom.operators.projection import union_all
from starloom.reports.customers import get_customer_purchases
from starloom.session import small_tasks, get_shuffle_partitions
from starloom.sources.scratch import written

# Chunk size for generating popular candidates, so a customer with a long history is split across several tasks.
PRODUCTS_PER_PIECE = 4096
# Smoothing pseudo-count added to each product's transition total, which discounts scores from rarely bought products.
PRIOR_LINKS = 4


def recommend_products(
    sales: DataFrame, cutoff: date, num_offers: int = 10, num_neighbours: int = 6
) -> DataFrame:
    """Return up to ``num_offers`` top-ranked products that each customer had not bought before ``cutoff``.

    Each purchased product contributes a score to its top ``num_neighbours`` neighbours. Popular products fill the
    remaining slots. The result is materialized eagerly, with a bounded share of the purchases and scores per task.
    """
    with small_tasks(sales):
        return written(_rank_offers(sales, cutoff, num_offers, num_neighbours))


def _rank_offers(
    sales: DataFrame, cutoff: date, num_offers: int, num_neighbours: int
) -> DataFrame:
    first_purchases = written(
        get_customer_purchases(sales)
        .filter(
            F.isnotnull("sls_prd_key") & (F.col("sls_order_dt") < date_literal(cutoff))
        )
        .groupBy("customer_id", F.col("sls_prd_key").alias("product_number"))
        .agg(F.min("sls_order_dt").alias("day"))
    )
    popularity = first_purchases.groupBy("product_number").agg(
        (-F.count("*")).alias("rarity")
    )
    catalogue = broadcast_if_small(
        with_dense_key(popularity, "product", ["rarity"]).drop("rarity")
    )
    history = lookup(first_purchases, catalogue, ["product_number"], "inner")
    owned_counts = first_purchases.groupBy("customer_id").agg(
        F.count("*").alias("owned")
    )

    # The join fans each purchase out to several neighbours, so repartition to give each task less than a file split.
    repartitioned = history.repartition(
        get_shuffle_partitions(sales.sparkSession), "customer_id", "product"
    )
    scores = lookup(
        repartitioned,
        broadcast_if_small(_find_top_neighbours(history, num_neighbours)),
        ["product"],
        "inner",
    )
    candidates = [
        scores.selectExpr("customer_id", "neighbour AS product", "score"),
        _get_popular_candidates(owned_counts, num_offers, catalogue.count()),
        history.select("customer_id", "product", F.lit(float("-inf")).alias("score")),
    ]
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    top_offers = (
        union_all(candidates)
        .groupBy("customer_id", "product")
        .agg(F.sum("score").alias("score"))
        .filter("score >= 0")
        .withColumn("offer_rank", F.row_number().over(rank_window))
        .filter(F.col("offer_rank") <= num_offers)
    )
    return lookup(top_offers, catalogue, ["product"], "inner").select(
        "customer_id", "offer_rank", "product_number", "score"
    )


def _find_top_neighbours(history: DataFrame, top_k: int) -> DataFrame:
    """Return each product's ``top_k`` most frequent neighbours, scored by their share of its transitions."""
    # Use a hash as the tiebreaker for products that were first bought on the same day.
    hashed = history.select(
        "customer_id",
        "day",
        F.xxhash64("customer_id", "product").alias("lot"),
        "product",
    )
    transitions = written(
        with_previous_values(
            hashed, ["customer_id"], ["day", "lot", "product"], "product", 1
        )
        .select("product", F.get("previous", 0).alias("before"))
        .dropna()
        .selectExpr(
            "stack(2, product, before, before, product) AS (product, neighbour)"
        )
        .groupBy("product", "neighbour")
        .count()
    )
    rank_window = Window.partitionBy("product").orderBy(F.desc("count"), "neighbour")
    top_neighbours = transitions.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_k)
    totals = transitions.groupBy("product").agg(
        (F.sum("count") + PRIOR_LINKS).alias("links")
    )
    # Round up to multiples of a power of two, which sum exactly, so ties do not depend on row order.
    score = F.ceil(F.col("count") / F.col("links") * 2**20) / 2**20
    return top_neighbours.join(totals, "product").select(
        "product", "neighbour", score.alias("score")
    )


def _get_popular_candidates(
    owned_counts: DataFrame, num_offers: int, products: int
) -> DataFrame:
    """Return enough of the most popular products per customer to leave ``num_offers`` after excluding owned ones."""
    max_rank = F.least(F.col("owned") + num_offers, F.lit(products))
    return (
        owned_counts.withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), max_rank, F.lit(PRODUCTS_PER_PIECE))),
        )
        .repartition(
            get_shuffle_partitions(owned_counts.sparkSession), "customer_id", "first"
        )
        .withColumn(
            "product",
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + PRODUCTS_PER_PIECE - 1, max_rank)
                )
            ),
        )
        .select("customer_id", "product", F.lit(0.0).alias("score"))
    )
