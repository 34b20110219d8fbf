"""Unsupervised probabilistic record linkage for customers (Fellegi and Sunter, 1969).

Each field of a pair has a comparison level: ``same``, ``close``, ``different``, or null (zero weight) if either value
is missing. Non-match rates (u probabilities) are estimated from all customers, with a term frequency adjustment so
that a common name or default birthdate is weak evidence. Match rates (m probabilities) are estimated by
expectation-maximisation (EM).
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.codes import unknown_to_null
from starloom.identity.clusters import nullify_placeholder_birthdates
from starloom.operators.joins import lookup, force_shuffle_join
from starloom.operators.projection import union_all, with_computed
from starloom.operators.similarity import (
    is_within_edit_distance,
    links_to_smallest,
    find_fuzzy_pairs,
    with_block_size,
)
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import written

SAME = "same"
CLOSE = "close"
DIFFERENT = "different"
_NAME_GUESS = {SAME: 0.7, CLOSE: 0.28, DIFFERENT: 0.02}
_VALUE_GUESS = {SAME: 0.95, DIFFERENT: 0.05}

# Comparison fields and their initial m probabilities.
FIELDS = {
    "first_name": _NAME_GUESS,
    "last_name": _NAME_GUESS,
    "birthdate": _VALUE_GUESS,
    "gender": _VALUE_GUESS,
    "country": _VALUE_GUESS,
}
_NAME_FIELDS = [
    field for field, initial_rates in FIELDS.items() if CLOSE in initial_rates
]
# Training thresholds under the initial model: a block must be able to reach the first match probability, and a pair
# within it must reach the second.
_LEARN_BLOCKS_FROM, _LEARN_PAIRS_FROM = 0.1, 0.001
# Weight of the initial m probabilities, as a pseudo-count of known matches.
_PRIOR_WEIGHT = 10
_ITERATIONS = 50
_GROUP_SIZE = 100


def build_customer_profiles(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per silver customer: the id as ``node`` and the lowercased :data:`FIELDS`, null where unknown.

    Conflicting ERP values are resolved by taking the minimum.
    """
    erp_attrs = nullify_placeholder_birthdates(demographics).groupBy("cid")
    erp_attrs = erp_attrs.agg(
        F.min("bdate").alias("birthdate"), F.min(unknown_to_null("gen")).alias("gen")
    )
    countries = locations.groupBy("cid").agg(
        F.min(F.lower(unknown_to_null("cntry"))).alias("country")
    )
    return lookup(
        lookup(customers.withColumnRenamed("cst_key", "cid"), erp_attrs, ["cid"]),
        countries,
        ["cid"],
    ).select(
        F.col("cst_id").alias("node"),
        F.nullif(F.lower("cst_firstname"), F.lit("")).alias("first_name"),
        F.nullif(F.lower("cst_lastname"), F.lit("")).alias("last_name"),
        "birthdate",
        F.lower(F.coalesce(unknown_to_null("cst_gndr"), "gen")).alias("gender"),
        "country",
    )


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds of a match, with per-field m (``same_person``) and u (``strangers``) probabilities."""

    log_prior: float
    same_person: dict[str, dict[str, float]]
    strangers: dict[str, dict[str, float]]
    # Non-null count per field.
    filled: dict[str, int]

    def log_chance(self) -> Column:
        """Return a pair's log u probability, using the value's relative frequency for fields that match exactly."""
        return sum(
            _log_rate(field, {SAME: self._share(field), **self.strangers[field]})
            for field in FIELDS
        )

    def log_odds(self) -> Column:
        """Return the log odds that a compared pair is a match."""
        return (
            self.log_prior
            + sum(_log_rate(field, self.same_person[field]) for field in FIELDS)
            - self.log_chance()
        )

    def best_log_odds(self, shared_mask: Column, both_close: bool) -> Column:
        """Return an upper bound on the log odds for ``left`` when only the fields in ``shared_mask`` match exactly.

        The bound assumes all other fields are null, except for one close name, or two with ``both_close``.
        """
        exact, fuzzy = [], [F.lit(0.0)]
        for bit, (field, rates) in enumerate(self.same_person.items()):
            is_shared = F.getbit(shared_mask, F.lit(bit)) == 1
            exact.append(
                F.when(is_shared, F.ln(rates[SAME] / self._share(field))).otherwise(0.0)
            )
            if CLOSE in rates:
                fuzzy.append(
                    F.when(
                        ~is_shared,
                        math.log(rates[CLOSE] / self.strangers[field][CLOSE]),
                    ).otherwise(0.0)
                )
        return (
            self.log_prior
            + sum(exact)
            + (sum(fuzzy) if both_close else F.greatest(*fuzzy))
        )

    def _share(self, field: str) -> Column:
        return F.col("left")[f"{field}_holders"] / max(self.filled[field], 1)


def fit_model(profiles: DataFrame) -> tuple[DataFrame, MatchModel]:
    """Materialize the output of :func:`build_customer_profiles` with value frequencies, and fit the model on it."""
    enriched = written(_with_value_frequencies(written(profiles)))
    population = enriched.count()
    initial_model = MatchModel(
        _log_prior(population / 100, population),
        FIELDS,
        *_estimate_non_match_rates(enriched, population),
    )
    training_pairs = _find_likely_pairs(
        enriched, initial_model, _LEARN_BLOCKS_FROM, _LEARN_PAIRS_FROM
    )
    # Group by comparison pattern and log u probability (rounded to 0.5) to bound the number of rows collected.
    patterns = training_pairs.groupBy(
        *FIELDS, (F.round(F.col("log_chance") * 2) / 2).alias("log_chance")
    ).count()
    counts = pd.DataFrame(
        sorted(patterns.collect(), key=repr), columns=patterns.columns
    )
    return enriched, _fit_match_parameters(counts, initial_model, population)


def score_pairs(
    profiles: DataFrame, model: MatchModel, review_from: float = 0.1
) -> DataFrame:
    """Return pairs with a match probability of at least ``review_from``, with each field's comparison level.

    Takes the output of :func:`fit_model`. Block size is not capped: a pair is skipped only if its exact matches and
    close names together cannot reach the threshold. Identical profiles are paired with the one that has the smallest
    id, which represents them in all other pairs.
    """
    return _find_likely_pairs(profiles, model, review_from, review_from).select(
        F.col("a").alias("customer_id_a"),
        F.col("b").alias("customer_id_b"),
        *(F.col(field).alias(f"{field}_match") for field in FIELDS),
        "match_probability",
    )


def build_review_queue(scored: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Add a ``decision`` to the output of :func:`score_pairs`: ``match`` (safe to merge) or manual ``review``."""
    return scored.withColumn(
        "decision",
        F.when(F.col("match_probability") >= threshold, "match").otherwise("review"),
    )


def _find_likely_pairs(
    profiles: DataFrame,
    model: MatchModel,
    block_threshold: float,
    pair_threshold: float,
) -> DataFrame:
    nodes = profiles.select("node", F.struct("*").alias("left"))
    duplicate_links = written(
        links_to_smallest(profiles.withColumn("profile", F.struct(*FIELDS)), "profile")
    )
    deduplicated = lookup(
        nodes, force_shuffle_join(duplicate_links), {"node": "b"}, "anti"
    )
    blocks = written(
        with_block_size(
            _build_blocking_keys(deduplicated, model, block_threshold, both_close=False)
        )
    )
    left = blocks.repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    ).withColumnRenamed("node", "a")
    right = blocks.selectExpr("block", "node AS b", "left AS right")
    block_pairs = lookup(
        left, force_shuffle_join(right), ["block"], "inner", F.expr("a < b")
    )
    fuzzy_pairs = _find_fuzzy_name_pairs(deduplicated, model, block_threshold)
    exact_pairs = lookup(
        duplicate_links, force_shuffle_join(nodes), {"b": "node"}, "inner"
    )
    exact_pairs = exact_pairs.selectExpr("a", "b", "left", "left AS right")
    probability = (1 / (1 + F.exp(-model.log_odds()))).alias("match_probability")
    scored = _compared(
        union_all(
            df.select(*exact_pairs.columns)
            for df in (block_pairs, fuzzy_pairs, exact_pairs)
        )
    )
    scored = scored.select(
        "a", "b", *FIELDS, model.log_chance().alias("log_chance"), probability
    )
    return scored.where(F.col("match_probability") >= pair_threshold).distinct()


def _find_fuzzy_name_pairs(
    nodes: DataFrame, model: MatchModel, threshold: float
) -> DataFrame:
    """Find candidate pairs that need a fuzzy match on both names to reach ``threshold``.

    These blocks can span a whole country, so candidates come from a fuzzy join on the name field with the lower
    u probability for ``close``. Spellings are deduplicated within each block before the search.
    """
    name_field = min(_NAME_FIELDS, key=lambda field: model.strangers[field][CLOSE])
    with_names = nodes.where(
        F.least(*(F.col("left")[field].isNotNull() for field in _NAME_FIELDS))
    )
    blocks = _build_blocking_keys(
        with_names, model, threshold, both_close=True
    ).withColumn("text", F.col("left")[name_field])
    members = written(blocks.withColumn("spelling", F.xxhash64("block", "text")))
    name_pairs = written(
        find_fuzzy_pairs(
            members.selectExpr("block", "text", "spelling AS node").distinct()
        )
    )
    pairs = lookup(
        members.selectExpr("spelling AS a", "left AS one"),
        force_shuffle_join(name_pairs),
        ["a"],
        "inner",
    )
    names_close = F.least(
        *(
            is_within_edit_distance(F.col("one")[field], F.col("other")[field])
            for field in _NAME_FIELDS
        )
    )
    right = force_shuffle_join(members.selectExpr("spelling AS b", "left AS other"))
    pairs = lookup(pairs, right, ["b"], "inner", names_close)
    return pairs.selectExpr(
        "least(one.node, other.node) AS a",
        "greatest(one.node, other.node) AS b",
        "if(one.node < other.node, one, other) AS left",
        "if(one.node < other.node, other, one) AS right",
    )


def _build_blocking_keys(
    nodes: DataFrame, model: MatchModel, threshold: float, both_close: bool
) -> DataFrame:
    """Build a ``block`` key for each minimal subset of a profile's values that could let a pair reach ``threshold``.

    Common names are blocked on additional fields, while a rare name is a key on its own, so a record with a null
    birthdate is still compared with the rest of that block. Supersets are dropped, as the smaller key covers their
    pairs. With ``both_close``, use the subsets that need two close names; otherwise those that need at most one.
    """
    shared_mask = F.col("shared")
    all_masks = F.sequence(F.lit(0), F.lit(2 ** len(FIELDS) - 1))
    min_log_odds = math.log(threshold / (1 - threshold))
    candidate_masks = F.filter(
        all_masks, lambda mask: model.best_log_odds(mask, both_close) >= min_log_odds
    )
    is_set = [F.getbit(shared_mask, F.lit(bit)) == 1 for bit in range(len(FIELDS))]
    is_redundant = F.greatest(
        *(
            is_set[bit] & F.array_contains("enough", shared_mask - 2**bit)
            for bit in range(len(FIELDS))
        )
    )
    if both_close:
        is_redundant |= (
            model.best_log_odds(shared_mask, both_close=False) >= min_log_odds
        )
    key_values = [
        F.when(is_shared, F.col("left")[field])
        for is_shared, field in zip(is_set, FIELDS)
    ]
    return (
        with_computed(nodes, enough=candidate_masks)
        .withColumn("shared", F.explode("enough"))
        .where(~is_redundant)
        .select("node", "left", F.xxhash64(shared_mask, *key_values).alias("block"))
    )


def _with_value_frequencies(profiles: DataFrame) -> DataFrame:
    """Add a ``<field>_holders`` column per field with the number of profiles that share the value."""
    enriched = profiles
    for field in FIELDS:
        counts = profiles.groupBy(field).agg(F.count("*").alias(f"{field}_holders"))
        enriched = lookup(
            enriched,
            force_shuffle_join(counts) if field in _NAME_FIELDS else counts,
            [field],
        )
    return enriched


def _compared(pairs: DataFrame) -> DataFrame:
    """Add each field's comparison level between the ``left`` and ``right`` structs."""

    def compare_field(field: str) -> Column:
        left = F.col("left")[field]
        right = F.col("right")[field]
        is_close = (
            is_within_edit_distance(left, right)
            if CLOSE in FIELDS[field]
            else F.lit(False)
        )
        return (
            F.when(left == right, SAME)
            .when(is_close, CLOSE)
            .when(left != right, DIFFERENT)
        )

    return with_computed(pairs, **{field: compare_field(field) for field in FIELDS})


def _log_rate(field: str, rates: dict[str, float | Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col(field) == level, F.ln(F.lit(rate)))
            for level, rate in rates.items()
        ),
        F.lit(0.0),
    )


def _estimate_non_match_rates(
    profiles: DataFrame, population: int
) -> tuple[dict[str, dict[str, float]], dict[str, int]]:
    """Return each field's u probabilities for ``close`` and ``different``, and its non-null count.

    The rates are estimated by comparing each profile with the previous one in a small pseudo-random bucket.
    """
    node_hash = F.xxhash64("node")
    window = Window.partitionBy(
        F.pmod(node_hash, F.lit(population // _GROUP_SIZE + 1))
    ).orderBy(node_hash)
    random_pairs = profiles.select(
        F.struct("*").alias("left"), F.lag(F.struct("*")).over(window).alias("right")
    )
    count_exprs = [
        F.struct(
            F.count(F.col("left")[field]).alias("filled"),
            F.count(field).alias("compared"),
            *(
                F.count_if(F.col(field) == level).alias(level)
                for level in (CLOSE, DIFFERENT)
            ),
        )
        for field in FIELDS
    ]
    counts_by_field = dict(
        zip(FIELDS, _compared(random_pairs).agg(*count_exprs).first())
    )
    rates = {
        field: {
            level: (counts[level] + 1) / (counts.compared + 2)
            for level in (CLOSE, DIFFERENT)
        }
        for field, counts in counts_by_field.items()
    }
    return rates, {field: counts.filled for field, counts in counts_by_field.items()}


def _log_prior(match_count: float, population: int) -> float:
    return math.log((match_count + 1) / max(math.comb(population, 2), 1))


def _fit_match_parameters(
    patterns: pd.DataFrame, initial_model: MatchModel, population: int
) -> MatchModel:
    """Estimate the match prior and the per-field m probabilities with EM."""
    counts = patterns["count"].to_numpy(float)
    log_u = patterns["log_chance"].to_numpy(float)
    masks = {
        (field, level): (patterns[field] == level).to_numpy()
        for field, prior in FIELDS.items()
        for level in prior
    }
    log_prior = initial_model.log_prior
    rates = dict(initial_model.same_person)
    for _ in range(_ITERATIONS):
        log_odds = log_prior + sum(
            math.log(rates[field][level]) * mask
            for (field, level), mask in masks.items()
        )
        matches = counts / (1 + np.exp(log_u - log_odds))
        log_prior = _log_prior(matches.sum(), population)
        for field, prior in FIELDS.items():
            weights = {
                level: matches[masks[field, level]].sum() + _PRIOR_WEIGHT * rate
                for level, rate in prior.items()
            }
            rates[field] = {
                level: float(weight / sum(weights.values()))
                for level, weight in weights.items()
            }
    return replace(initial_model, log_prior=log_prior, same_person=rates)
