"""Exact item co-occurrence for baskets of any size, without enumerating every pair in very large baskets."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small, lookup
from starloom.session import run_in_parallel, get_shuffle_partitions
from starloom.sources.scratch import written

# Baskets with more lines than this are treated as wide.
MAX_NARROW_BASKET_LINES = 32
# Up to this rank, Spark applies a window group limit to prune each task's rows before the shuffle.
_MAX_CLOSED = 999


@dataclass(frozen=True)
class Baskets:
    """Baskets encoded as sets of integer item IDs, assigned in ascending order of frequency.

    ``narrow`` has one row per basket, with its sorted ``items``. ``wide`` has one row per ``basket`` and ``item``,
    with the basket's ``width``. ``items`` maps each ``item`` to its ``name`` and support count (``baskets``).
    """

    narrow: DataFrame
    wide: DataFrame
    items: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket: str,
        item: str,
        narrow_lines: int = MAX_NARROW_BASKET_LINES,
    ) -> "Baskets":
        """Build baskets from rows with a non-null basket and item, deduplicating items within each basket."""
        lines = df.select(
            F.col(basket).alias("basket"), F.col(item).alias("name")
        ).dropna()
        row_id = F.monotonically_increasing_id()
        ranked_items = (
            lines.groupBy("name")
            .count()
            .orderBy("count", "name")
            .select("name", row_id.alias("item"))
        )
        oversized = (
            lines.groupBy("basket").count().filter(F.col("count") > narrow_lines)
        )
        tables = [ranked_items, oversized.select("basket", row_id.alias("wide"))]
        item_ids, wide_baskets = run_in_parallel(
            df.sparkSession, broadcast_if_small, tables
        )
        # Wide baskets are also grouped by item, so each of their items gets its own row.
        packed = written(
            lookup(lookup(lines, item_ids, ["name"]), wide_baskets, ["basket"])
            .groupBy("basket", "wide", F.when(F.isnotnull("wide"), F.col("item")))
            .agg(F.sort_array(F.collect_set("item")).alias("items"))
            .select("wide", "items")
        )
        members = packed.filter("wide IS NOT NULL").selectExpr(
            "wide AS basket", "items[0] AS item"
        )
        wide = written(
            lookup(
                members,
                members.groupBy("basket").agg(F.count("*").alias("width")),
                ["basket"],
            )
        )
        counts = (
            packed.select(F.explode("items").alias("item"))
            .groupBy("item")
            .agg(F.count("*").alias("baskets"))
        )
        return cls(
            packed.filter("wide IS NULL").select("items"),
            wide,
            broadcast_if_small(counts.join(item_ids, "item")),
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return (
            self.narrow.select()
            .union(self.wide.select("basket").distinct().select())
            .count()
        )


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> Iterator[DataFrame]:
    """For each size from 2 to ``max_size``, yield the itemsets (``item_1``, ...) in at least ``min_support`` baskets.

    Only frequent itemsets are extended, one item at a time and rarest first. A frequent itemset must occur in a basket
    other than the ``min_support - 1`` widest baskets containing its parent. Those baskets are therefore marked
    ``closed``: they are never expanded, only probed for candidates generated from the other baskets.
    """
    is_frequent = F.col("baskets") >= min_support
    frequent = baskets.items.filter(is_frequent).select("item")
    narrow = lookup(
        _extend_itemsets(baskets.narrow, "item_1"), frequent, {"item_1": "item"}, "semi"
    )
    wide = lookup(baskets.wide, frequent, ["item"], "semi").withColumnRenamed(
        "item", "item_1"
    )
    for size in range(2, max_size + 1):
        *parent_cols, new_col = cols = [f"item_{i}" for i in range(1, size + 1)]
        closed = _find_widest_baskets(
            wide, parent_cols, min(min_support - 1, _MAX_CLOSED)
        )
        narrow = _extend_itemsets(narrow, new_col)
        expanded = _generate_wide_candidates(wide, closed, cols)

        counts = (
            narrow.select(*cols)
            .union(expanded.select(*cols))
            .groupBy(*cols)
            .agg(F.count("*").alias("baskets"))
        )
        max_support = F.col("baskets") + F.zeroifnull(F.array_size("closed"))
        candidates = written(
            lookup(counts, closed, parent_cols).filter(max_support >= min_support)
        )
        matches = _match_closed_baskets(candidates, wide, cols)
        by_itemset = matches.unionByName(
            candidates.filter(is_frequent), allowMissingColumns=True
        ).groupBy(*cols)
        frequent = by_itemset.agg(
            (F.max("baskets") + F.count("basket")).alias("baskets")
        ).filter(is_frequent)
        if size < max_size:
            frequent = written(frequent)
            narrow = lookup(narrow, frequent, cols, "semi")
            wide = written(
                lookup(
                    expanded.unionByName(matches.drop("baskets")),
                    frequent,
                    cols,
                    "semi",
                )
            )
        yield frequent


def _find_widest_baskets(
    wide: DataFrame, item_cols: list[str], top_n: int
) -> DataFrame:
    """Collect the ``top_n`` widest baskets containing each itemset into the array column ``closed``."""
    rank = F.row_number().over(
        Window.partitionBy(*item_cols).orderBy(F.desc("width"), "basket")
    )
    widest = wide.withColumn("place", rank).filter(F.col("place") <= top_n)
    return widest.groupBy(*item_cols).agg(F.collect_list("basket").alias("closed"))


def _generate_wide_candidates(
    wide: DataFrame, closed: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Generate candidates over ``item_cols`` by joining a wide basket's itemsets that differ only in the last item."""
    *prefix, last_col, new_col = item_cols
    expandable = lookup(
        wide,
        closed,
        [*prefix, last_col],
        "anti",
        also=F.expr("array_contains(closed, basket)"),
    )
    shuffled = expandable.repartition(
        get_shuffle_partitions(wide.sparkSession), "basket", *prefix, last_col
    )
    extensions = wide.select("basket", *prefix, F.col(last_col).alias(new_col))
    return lookup(
        shuffled,
        extensions,
        ["basket", *prefix],
        "inner",
        also=F.col(last_col) < F.col(new_col),
    )


def _match_closed_baskets(
    candidates: DataFrame, wide: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Return one row per candidate itemset and ``closed`` basket that contains it."""
    *prefix, last_col, new_col = item_cols
    probes = candidates.select(
        *item_cols, "baskets", F.explode("closed").alias("basket")
    )
    return lookup(
        probes,
        wide.withColumnRenamed(last_col, new_col),
        ["basket", *prefix, new_col],
        "inner",
    )


def _extend_itemsets(narrow: DataFrame, new_col: str) -> DataFrame:
    """Explode ``items`` into ``new_col``, keeping only the subsequent items in each row's array."""
    suffix = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        narrow.select("*", F.posexplode("items").alias("place", new_col))
        .withColumn("items", suffix)
        .drop("place")
    )


def build_narrow_edges(baskets: Baskets) -> DataFrame:
    """Build edges from ``item`` to ``other``, where ``weight`` is the number of narrow baskets containing both."""
    pairs = (
        _extend_itemsets(_extend_itemsets(baskets.narrow, "a"), "b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("weight"))
    )
    return written(pairs).selectExpr("stack(2, a, b, b, a) AS (item, other)", "weight")
