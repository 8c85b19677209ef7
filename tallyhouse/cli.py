"""The command line: one subcommand per job that a scheduler would start."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.records import conform_to_schema
from tallyhouse.operators.staging import stage_rates, stage_transactions
from tallyhouse.plans import data_tests, gold, raw_loads, silver
from tallyhouse.plans.daily_run import BRONZE, Landing, run_daily
from tallyhouse.plans.rate_repair import repair_warehouse
from tallyhouse.plans.warehouse import build_models, snapshot_users
from tallyhouse.queries.listing import get_all_queries
from tallyhouse.schemas import (
    ATTEMPT_SCHEMA,
    CANDLE_SCHEMA,
    TRANSACTION_SCHEMA,
    USER_SCHEMA,
)
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import Warehouse
from tallyhouse.sources.landing import read_records
from tallyhouse.sources.rate_client import PUBLIC_CANDLES_URL, RateClient
from tallyhouse.sources.rate_endpoints import Endpoint, LiveEndpoint, RecordedEndpoint
from tallyhouse.sources.tables import stream_parquet
from tallyhouse.streaming.rate_matching import match_rates, get_matched_table
from tallyhouse.streaming.running import CONTINUOUS_INTERVAL, FIVE_MINUTES, await_all
from tallyhouse.streaming.transactions import (
    Dimensions,
    enrich_stream,
    get_enriched_table,
)

_EXPORTS = {
    "users": (raw_loads.RAW_USERS, USER_SCHEMA),
    "transactions": (raw_loads.RAW_TRANSACTIONS, TRANSACTION_SCHEMA),
}
_TRIGGERS = {
    "five-minutes": FIVE_MINUTES,
    "continuous": CONTINUOUS_INTERVAL,
    "until-done": None,
}


def _build_spark_session(options: argparse.Namespace) -> SparkSession:
    return build_session(dict(setting.split("=", 1) for setting in options.conf))


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_build_spark_session(options), options.warehouse, options.prefix)


def _instant(text: str) -> datetime:
    """An ISO time, in UTC unless it names a zone."""
    time = datetime.fromisoformat(text)
    return time.replace(tzinfo=time.tzinfo or UTC)


def _build_endpoint(options: argparse.Namespace) -> Endpoint:
    if options.replay:
        return RecordedEndpoint(
            _build_spark_session(options)
            .read.schema(ATTEMPT_SCHEMA)
            .parquet(options.replay)
        )
    return LiveEndpoint(RateClient(options.url), options.connections)


def _read_transaction_stream(options: argparse.Namespace) -> DataFrame:
    return stage_transactions(
        stream_parquet(
            _build_spark_session(options), options.transactions, TRANSACTION_SCHEMA
        )
    )


def _list(options: argparse.Namespace) -> int:
    """List the queries, with what each one does."""
    for name, query in get_all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _query(options: argparse.Namespace) -> int:
    """Run a query over a folder of input tables."""
    result = get_all_queries()[options.name](
        _build_spark_session(options), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
    return 0


def _daily_run(options: argparse.Namespace) -> int:
    """Land new deliveries, update the marts and test them. Exits with 1 if a test is in error."""
    landing = Landing(options.transactions, options.users, options.rates)
    return 0 if run_daily(landing, _build_warehouse(options), options.as_of) else 1


def _fetch_rates(options: argparse.Namespace) -> int:
    """Download the candles that landed transactions need. Exits with 1 if there are none."""
    warehouse = _build_warehouse(options)
    transactions = conform_to_schema(
        read_records(warehouse.spark, options.transactions), TRANSACTION_SCHEMA
    )
    candles = raw_loads.ingest_rates(
        warehouse, transactions, _build_endpoint(options), options.export
    )
    return 1 if candles.isEmpty() else 0


def _repair_rates(options: argparse.Namespace) -> int:
    """Download the candles that unpriced facts lack, and update rates, facts and marts."""
    repair_warehouse(_build_warehouse(options), _build_endpoint(options))
    return 0


def _combine_rates(options: argparse.Namespace) -> int:
    """Replace the raw rates table with a folder of candle CSV files."""
    raw_loads.combine_rate_files(_build_warehouse(options), options.csv)
    return 0


def _load_export(options: argparse.Namespace) -> int:
    """Replace the managed raw users or transactions table with a CSV export."""
    name, schema = _EXPORTS[options.table]
    raw_loads.load_export(
        _build_warehouse(options), options.csv, name, schema, options.multi_line
    )
    return 0


def _snapshot(options: argparse.Namespace) -> int:
    """Merge the loaded users export into the KYC history."""
    snapshot_users(_build_warehouse(options), raw_loads.RAW_TABLES)
    return 0


def _build(options: argparse.Namespace) -> int:
    """Rebuild views, facts and marts from the loaded exports, the history and the raw rates."""
    warehouse = _build_warehouse(options)
    warehouse.publish(raw_loads.RAW_RATES, warehouse.versioned(raw_loads.RAW_RATES))
    build_models(warehouse, raw_loads.RAW_TABLES)
    return 0


def _test(options: argparse.Namespace) -> int:
    """Test a built warehouse and store the reports. Exits with 1 if a test is in error."""
    warehouse = _build_warehouse(options)
    rates = BRONZE.rates if warehouse.has(BRONZE.rates) else raw_loads.RAW_RATES
    report = data_tests.audit_warehouse(warehouse, rates, options.as_of)
    return 0 if data_tests.log_test_results(report) else 1


def _export_run(options: argparse.Namespace) -> int:
    """Load both exports, then snapshot, build and test. Exits with 1 if a test is in error."""
    for table in _EXPORTS:
        _load_export(
            argparse.Namespace(
                **vars(options), table=table, csv=getattr(options, table)
            )
        )
    return _snapshot(options) or _build(options) or _test(options)


def _compact_facts(options: argparse.Namespace) -> int:
    """Rewrite the gold fact table in order of user and time within each day."""
    gold.compact_gold(_build_warehouse(options))
    return 0


def _enrich_stream(options: argparse.Namespace) -> int:
    """Enrich transactions as they arrive, from the warehouse's current history and rates."""
    warehouse = _build_warehouse(options)
    history = silver.stored_history(warehouse)
    closes = silver.get_closes_table(warehouse)
    dimensions = Dimensions(history=history.read, rates=closes.read)
    stream = _read_transaction_stream(options)
    table = get_enriched_table(warehouse.spark, options.output)
    await_all(enrich_stream(stream, dimensions, table, _TRIGGERS[options.cadence]))
    return 0


def _match_rates(options: argparse.Namespace) -> int:
    """Store transactions as they arrive, and price each one as soon as its candle lands."""
    spark = _build_spark_session(options)
    rates = stage_rates(stream_parquet(spark, options.rates, CANDLE_SCHEMA[:-1]))
    table = get_matched_table(spark, options.output)
    await_all(
        match_rates(
            _read_transaction_stream(options), rates, table, _TRIGGERS[options.cadence]
        )
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    with_spark = argparse.ArgumentParser(add_help=False)
    with_spark.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    with_warehouse = argparse.ArgumentParser(add_help=False, parents=[with_spark])
    with_warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    with_warehouse.add_argument(
        "--prefix", default="", help="goes before each namespace's name"
    )
    with_tests = argparse.ArgumentParser(add_help=False)
    with_tests.add_argument(
        "--as-of",
        type=_instant,
        default=datetime.now(UTC),
        help="when rates must be fresh; now",
    )
    with_service = argparse.ArgumentParser(add_help=False)
    with_service.add_argument(
        "--url", default=PUBLIC_CANDLES_URL, help="the rate service"
    )
    with_service.add_argument(
        "--connections", type=int, default=4, help="requests side by side"
    )
    with_service.add_argument(
        "--replay", help="a Parquet log of attempts, instead of the service"
    )
    with_export = argparse.ArgumentParser(add_help=False)
    with_export.add_argument(
        "--multi-line",
        action="store_true",
        help="values hold line breaks; one task per file",
    )
    with_stream = argparse.ArgumentParser(add_help=False)
    with_stream.add_argument(
        "--transactions", required=True, help="a growing Parquet dataset"
    )
    with_stream.add_argument(
        "--output", required=True, help="the folder of the table to keep"
    )
    with_stream.add_argument("--cadence", choices=_TRIGGERS, default="five-minutes")

    parser = argparse.ArgumentParser(prog="tallyhouse")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, parents=list(parents), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    add(_list)

    command = add(_query, with_spark)
    command.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see `list`"
    )
    command.add_argument("--data", required=True, help="the folder of input tables")
    command.add_argument(
        "--output", help="a new folder for the result; else its top is shown"
    )

    command = add(_daily_run, with_warehouse, with_tests)
    command.add_argument(
        "--transactions", required=True, help="a folder of landed CSV files"
    )
    command.add_argument("--users", required=True, help="a folder of landed CSV files")
    command.add_argument(
        "--rates", help="a Parquet dataset; else the warehouse's raw rates"
    )

    command = add(_fetch_rates, with_warehouse, with_service)
    command.add_argument(
        "--transactions", required=True, help="a folder of landed CSV files"
    )
    command.add_argument(
        "--export", required=True, help="a folder to replace with per-symbol CSV"
    )

    add(_repair_rates, with_warehouse, with_service)

    command = add(_combine_rates, with_warehouse)
    command.add_argument("--csv", required=True, help="a folder of candle CSV files")

    command = add(_load_export, with_warehouse, with_export)
    command.add_argument("table", choices=_EXPORTS)
    command.add_argument(
        "--csv", required=True, help="a CSV file or folder, with headers"
    )

    add(_snapshot, with_warehouse)
    add(_build, with_warehouse)
    add(_test, with_warehouse, with_tests)

    command = add(_export_run, with_warehouse, with_export, with_tests)
    for table in _EXPORTS:
        command.add_argument(
            f"--{table}", required=True, help="a CSV file or folder, with headers"
        )

    add(_compact_facts, with_warehouse)
    add(_enrich_stream, with_warehouse, with_stream)

    command = add(_match_rates, with_spark, with_stream)
    command.add_argument(
        "--rates", required=True, help="a growing Parquet dataset of candles"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(arguments)
    return options.run(options)
