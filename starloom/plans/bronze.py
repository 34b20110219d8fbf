"""Bronze layer: ingest the six raw feeds into typed tables."""

from starloom.schemas import BRONZE_SCHEMAS, CUSTOMERS
from starloom.session import run_in_parallel
from starloom.sources.feeds import read_feed
from starloom.sources.warehouse import Warehouse


def load_bronze(
    warehouse: Warehouse,
    source_dir: str,
    *,
    infer: bool = False,
    single_line: bool = False
) -> dict[str, int]:
    """Recreate the bronze tables, load the feeds in parallel and return the row count of each table.

    See :func:`starloom.sources.feeds.read_feed` for ``infer`` and ``single_line``. A record that does not match its
    table's schema raises an error. Customers are only loaded into an empty table; other feeds overwrite their tables.
    """

    def load_feed(feed: str) -> int:
        df = read_feed(
            warehouse.spark, source_dir, feed, infer=infer, single_line=single_line
        )
        table = warehouse.empty_table("bronze", feed, BRONZE_SCHEMAS[feed])
        return table.load_if_empty(df) if feed == CUSTOMERS else table.replace(df)

    return dict(
        zip(BRONZE_SCHEMAS, run_in_parallel(warehouse.spark, load_feed, BRONZE_SCHEMAS))
    )
