"""Small test corpora. All text is synthetic, including the insults and license notices."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

type Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "version document score spans rank content lines start found leaks fingerprint kept_text a.b".split()

_SYLLABLES = "ka lo mi ne su ta ri vo é ün ch st".split()


def prose(seed: int, words: int) -> str:
    """Generate a pseudo-random word sequence that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def insulting(seed: int, words: int) -> str:
    """Generate the same text as :func:`prose`, with every twentieth word replaced by an insult."""
    rng = random.Random(seed)
    insults = (f"zorb{rng.choice(_SYLLABLES)}" for _ in range(words))
    return " ".join(
        word if i % 20 else next(insults)
        for i, word in enumerate(prose(seed, words).split())
    )


def make_edge_case_docs() -> list[Doc]:
    """Return documents covering null, empty, blank and long text, duplicate rows and null, duplicate or extreme ids."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c\n"),
        (9003, "one"),
        (9004, "\0 İSTANBUL ẞ 😀\xa0\u2028 " * 30),
        (9005, prose(9005, 40_000)),
        (9006, "x" * 70_000),
        (9007, prose(9007, 90)),
        (9007, prose(9007, 90)),
        (9008, prose(9008, 90)),
        (9008, prose(9009, 90)),
        (None, prose(9008, 90)),
        (None, prose(9010, 90)),
        (None, None),
        (-(2**63), prose(9011, 90)),
        (2**63 - 1, prose(9011, 90)),
    ]


def table(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns that collide with internal column names."""
    df = make_df(spark, "doc_id long, text string", docs).repartition(3)
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def positions_to_spans(covered_positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ``(start, end)`` spans."""
    positions = set(covered_positions)
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )
