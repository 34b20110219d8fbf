"""Item co-occurrence graph, in which two items are connected by every basket that contains both.

``edges`` and ``wide`` are the narrow edges and the wide baskets of :mod:`starloom.operators.baskets`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import (
    ROW_BYTES,
    broadcast_if_small,
    broadcast_within_limit,
    lookup,
)
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import written


def count_neighbours(edges: DataFrame, wide: DataFrame) -> DataFrame:
    """Count the distinct ``neighbours`` that share a basket with each item.

    An item's widest basket (``home``) is counted from its size without being expanded. Its other wide baskets are
    joined by item group (see :func:`_group_equivalent_items`), so even several very large baskets produce few pairs.
    """
    groups = _group_equivalent_items(wide)
    home_items = broadcast_if_small(
        wide.selectExpr("basket AS home", "item AS other_kind")
    )
    representatives = lookup(
        wide.drop("width"), groups.filter("item = kind"), ["item"], "inner"
    )
    other_baskets = representatives.filter("basket != home").select(
        "basket", "kind", "home"
    )
    # Generate each group's pairs in one task so they can be deduplicated without a shuffle.
    shuffled = other_baskets.repartition(
        get_shuffle_partitions(wide.sparkSession), "kind"
    )
    other_groups = broadcast_if_small(
        representatives.selectExpr("basket", "kind AS other_kind", "members")
    )
    pairs = lookup(shuffled, other_groups, ["basket"], "inner")
    pairs = written(
        lookup(pairs, home_items, ["home", "other_kind"], "anti")
        .drop("basket", "home")
        .distinct()
    )
    item_stats = lookup(
        groups, pairs.groupBy("kind").agg(F.sum("members").alias("further")), ["kind"]
    )

    joined = lookup(
        lookup(edges, groups, ["item"]),
        groups.selectExpr("item AS other", "kind AS other_kind"),
        ["other"],
    )
    narrow_only = lookup(
        lookup(joined, home_items, ["home", "other_kind"], "anti"),
        pairs,
        ["kind", "other_kind"],
        "anti",
    )
    wide_counts = item_stats.selectExpr(
        "item", "width - 1 + coalesce(further, 0) AS neighbours"
    )
    by_item = wide_counts.union(narrow_only.selectExpr("item", "1")).groupBy("item")
    return by_item.agg(F.sum("neighbours").alias("neighbours"))


def _group_equivalent_items(wide: DataFrame) -> DataFrame:
    """Group items that occur in exactly the same wide baskets.

    Each item gets its group's smallest item ID (``kind``), the group size (``members``), and its widest basket
    (``home``) with that basket's ``width``. Basket sets are compared by a 128-bit digest instead of being collected.
    """
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
    )
    widest = F.max(F.struct("width", F.col("basket").alias("home")))
    items = wide.groupBy("item").agg(digest.alias("digest"), widest.alias("widest"))
    groups = items.groupBy("digest").agg(
        F.min("item").alias("kind"), F.count("*").alias("members")
    )
    return broadcast_if_small(
        lookup(items, groups, ["digest"]).select("item", "kind", "members", "widest.*")
    )


def page_rank(
    edges: DataFrame, wide: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each item that shares a basket, weighting edges by co-occurrence count.

    Edges of ``wide`` baskets are never materialised. Contributions are summed per basket and joined back to its items,
    and each item subtracts its own. This gives the same matrix-vector product at a cost linear in the basket size.

    The remaining edges are partitioned by destination item, so one task sums an item's incoming contributions and each
    iteration shuffles about one partial sum per item.
    """
    wide = wide.filter("width > 1")
    weights = edges.drop("other").union(wide.selectExpr("item", "width - 1"))
    degrees = written(weights.groupBy("item").agg(F.sum("weight").alias("strength")))
    direct_edges = edges.union(
        wide.groupBy("item").count().selectExpr("item", "item", "-count")
    )
    direct_edges = written(
        direct_edges.hint("rebalance", "other").sortWithinPartitions("other", "item")
    )
    members = written(wide.drop("width"))
    item_count = degrees.count()
    basket_count = members.select("basket").distinct().count()

    initial_score = 1 / max(item_count, 1)
    score = ((1 - damping) * initial_score + damping * F.sum("flow")).alias("score")
    scores = degrees.withColumn("score", F.lit(initial_score))
    for _ in range(iterations):
        shares = scores.selectExpr("item", "score / strength AS share")
        shares = broadcast_within_limit(shares, item_count * (ROW_BYTES + 2 * 8))
        basket_sums = (
            lookup(members, shares, ["item"])
            .groupBy("basket")
            .agg(F.sum("share").alias("pool"))
        )
        wide_contribs = lookup(
            members,
            broadcast_within_limit(basket_sums, basket_count * 2 * ROW_BYTES),
            ["basket"],
        )
        contribs = lookup(direct_edges, shares, ["item"]).selectExpr(
            "other AS item", "share * weight AS flow"
        )
        contribs = contribs.union(wide_contribs.select("item", "pool")).unionByName(
            degrees, allowMissingColumns=True
        )
        scores = written(
            contribs.groupBy("item").agg(score, F.max("strength").alias("strength"))
        )
    return scores.select("item", "score")
