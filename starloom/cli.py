"""Load, update, validate and query a sales warehouse. Commands exit with a non-zero status on failure."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.catalogue import discover_queries
from starloom.incremental.deliveries import apply_deliveries
from starloom.landing.inspection import validate_feeds, store_verdicts
from starloom.plans.bronze import load_bronze
from starloom.plans.extracts import Extracts
from starloom.plans.gold import load_gold
from starloom.plans.refresh import refresh_warehouse, utc_today
from starloom.plans.silver import load_silver
from starloom.quality.integrity import run_integrity_checks
from starloom.reports.stored import REPORTS, run_report
from starloom.schemas import SALES_DELIVERIES
from starloom.session import build_session
from starloom.sources.inputs import stream_input
from starloom.sources.warehouse import Warehouse
from starloom.streaming.catch_up import ingest_new_deliveries
from starloom.upkeep.erasure import erase_inactive
from starloom.upkeep.journal import compact_journal, append_deliveries_to_journal

_ARGUMENTS = {
    "source_dir": {"help": "folder with the CSV feeds under crm/ and erp/"},
    "location": {"help": "folder of the warehouse"},
    "data_dir": {"help": "folder with one <table>.parquet per input table"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "a query that 'list' shows",
    },
    "report": {
        "choices": list(REPORTS),
        "help": "a report on what the warehouse holds",
    },
    "statement": {
        "help": "Spark SQL over <prefix>_bronze, <prefix>_silver and <prefix>_gold"
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "customers who were neither created nor ordered since are erased",
    },
    "--prefix": {
        "default": "dwh",
        "help": "the layers are called <prefix>_bronze and so on (default: dwh)",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "later birthdates are blanked (default: today)",
    },
    "--infer": {
        "action": "store_true",
        "help": "type the feeds by their contents first",
    },
    "--single-line": {
        "action": "store_true",
        "help": "allow line breaks in fields only in the locations",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a value that cannot be converted",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the tables that a stopped load has finished",
    },
    "--materialize": {
        "action": "store_true",
        "help": "store gold as tables instead of views",
    },
    "--verify": {
        "action": "store_true",
        "help": "fail unless every layer adds up afterwards",
    },
    "--compact": {
        "action": "store_true",
        "help": "drop superseded rows from the upserted tables afterwards",
    },
    "--output": {
        "help": "write the result as Parquet to this new folder, instead of showing its first rows"
    },
}


def _warehouse(spark: SparkSession, given: Namespace) -> Warehouse:
    return Warehouse(spark, given.location, given.prefix)


def _run_refresh(spark: SparkSession, given: Namespace) -> None:
    """Run a full refresh of bronze, silver and gold from the CSV feeds."""
    options = {
        name: getattr(given, name)
        for name in ("prefix", "infer", "single_line", "strict", "materialize")
    }
    warehouse = refresh_warehouse(
        spark, given.source_dir, given.location, given.run_date, **options
    )
    if given.verify and (
        failed_checks := run_integrity_checks(warehouse).filter("NOT passed").collect()
    ):
        raise SystemExit(f"The warehouse does not add up: {failed_checks}")


def _run_validate(spark: SparkSession, given: Namespace) -> None:
    """Validate the CSV feeds without loading them, and store the validation result for each file."""
    results = validate_feeds(spark, given.source_dir, single_line=given.single_line)
    results_table = store_verdicts(_warehouse(spark, given), results)
    if rejected_count := results_table.read().filter("NOT accepted").count():
        raise SystemExit(f"Rejected files: {rejected_count}. See {results_table.path}")


def _run_bronze(spark: SparkSession, given: Namespace) -> None:
    """Load the CSV feeds into bronze."""
    load_bronze(
        _warehouse(spark, given),
        given.source_dir,
        infer=given.infer,
        single_line=given.single_line,
    )


def _silver(spark: SparkSession, given: Namespace) -> None:
    """Rebuild silver from bronze."""
    load_silver(
        _warehouse(spark, given),
        given.run_date or utc_today(),
        strict=given.strict,
        resume=given.resume,
    )


def _gold(spark: SparkSession, given: Namespace) -> None:
    """Publish the star schema from silver, including any applied deliveries."""
    load_gold(_warehouse(spark, given), materialize=given.materialize)


def _run_deliver(spark: SparkSession, given: Namespace) -> None:
    """Apply CRM deliveries to a loaded warehouse."""
    apply_deliveries(
        _warehouse(spark, given),
        Extracts(spark, given.data_dir).raw,
        materialize=given.materialize,
    )


def _run_stream(spark: SparkSession, given: Namespace) -> None:
    """Run the delivery streams to ingest newly landed files."""
    ingest_new_deliveries(
        _warehouse(spark, given),
        partial(stream_input, spark, given.data_dir),
        compact=given.compact,
    )


def _run_journal(spark: SparkSession, given: Namespace) -> None:
    """Append sales deliveries to the journal of all delivered lines."""
    append_deliveries_to_journal(
        _warehouse(spark, given), Extracts(spark, given.data_dir).raw(SALES_DELIVERIES)
    )


def _run_compact(spark: SparkSession, given: Namespace) -> None:
    """Compact small files in the sales journal."""
    _write_or_show(compact_journal(_warehouse(spark, given)), given)


def _run_rollback(spark: SparkSession, given: Namespace) -> None:
    """Roll back silver to its state before an incomplete load."""
    _warehouse(spark, given).roll_back()


def _run_erase(spark: SparkSession, given: Namespace) -> None:
    """Permanently erase the personal records of inactive customers."""
    _write_or_show(
        erase_inactive(spark, given.location, given.cutoff, prefix=given.prefix), given
    )


def _run_report(spark: SparkSession, given: Namespace) -> None:
    """Run a report against an existing warehouse."""
    _write_or_show(run_report(_warehouse(spark, given), given.report), given)


def _run_sql(spark: SparkSession, given: Namespace) -> None:
    """Run a SQL statement against the tables and views of an existing warehouse."""
    _write_or_show(_warehouse(spark, given).spark.sql(given.statement), given)


def _run_query(spark: SparkSession, given: Namespace) -> None:
    """Run a built-in query."""
    _write_or_show(discover_queries()[given.name](spark, given.data_dir), given)


def _write_or_show(df: DataFrame, given: Namespace) -> None:
    if given.output:
        df.write.parquet(given.output)
    else:
        df.show(truncate=40)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "refresh": (
        _run_refresh,
        "source_dir location --prefix --run-date --infer --single-line --strict --materialize --verify",
    ),
    "validate": (_run_validate, "source_dir location --prefix --single-line"),
    "bronze": (_run_bronze, "source_dir location --prefix --infer --single-line"),
    "silver": (_silver, "location --prefix --run-date --strict --resume"),
    "gold": (_gold, "location --prefix --materialize"),
    "deliver": (_run_deliver, "data_dir location --prefix --materialize"),
    "stream": (_run_stream, "data_dir location --prefix --compact"),
    "journal": (_run_journal, "data_dir location --prefix"),
    "compact": (_run_compact, "location --prefix --output"),
    "rollback": (_run_rollback, "location --prefix"),
    "erase": (_run_erase, "location cutoff --prefix --output"),
    "report": (_run_report, "report location --prefix --output"),
    "sql": (_run_sql, "statement location --prefix --output"),
    "query": (_run_query, "name data_dir --output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all other Spark settings come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32} {query.__doc__.splitlines()[0]}")
    else:
        handler, _ = _COMMANDS[args.command]
        handler(SparkSession.getActiveSession() or build_session(), args)
