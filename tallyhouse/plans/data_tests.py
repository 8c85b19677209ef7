"""Define and run the warehouse's data quality tests."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.cleaning import KYC_LEVELS, STATUSES
from tallyhouse.operators import checks
from tallyhouse.plans.gold import FACTS, MARTS
from tallyhouse.plans.silver import (
    ENRICHED_VIEW,
    HISTORY_TABLE,
    STAGED_RATES,
    STAGED_TRANSACTIONS,
    STAGED_USERS,
)
from tallyhouse.sources.catalog import Warehouse

TEST_REPORT_TABLE = "gold.data_test_report"
CHECK_REPORT_TABLE = "gold.data_check_report"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DataTest:
    """An assertion about one column of a model."""

    model: str
    column: str
    kind: Literal["not_null", "unique", "accepted_values"]
    severity: Literal["error", "warn"] = "error"
    accepted: tuple[str, ...] = ()

    def failures(self, value: Column, occurrences: Column) -> Column:
        """Return the failure count as an aggregate expression over the column's distinct values."""
        match self.kind:
            case "not_null":
                return coalesce(F.sum(when(value.isNull(), occurrences)), lit(0))
            case "unique":
                return count_if(value.isNotNull() & (occurrences > 1))
            case "accepted_values":
                return count_if(value.isNotNull() & ~value.isin(*self.accepted))
        raise ValueError(f"unknown kind of data test: {self.kind!r}")


_KEY_COLUMNS = {
    STAGED_USERS: "user_id",
    STAGED_TRANSACTIONS: "transaction_id",
    ENRICHED_VIEW: "transaction_id",
    FACTS: "transaction_id",
    MARTS["day"]: "user_id",
}

# Duplicates are kept intentionally, so uniqueness tests only warn.
WAREHOUSE_TESTS = (
    *(DataTest(model, column, "not_null") for model, column in _KEY_COLUMNS.items()),
    *(
        DataTest(model, column, "unique", "warn")
        for model, column in _KEY_COLUMNS.items()
    ),
    DataTest(STAGED_TRANSACTIONS, "status", "accepted_values", accepted=STATUSES),
)

KYC_LEVEL_TESTS = (
    DataTest(STAGED_USERS, "kyc_level", "not_null"),
    DataTest(STAGED_USERS, "kyc_level", "accepted_values", accepted=KYC_LEVELS),
)


def write_test_report(warehouse: Warehouse) -> DataFrame:
    """Run `WAREHOUSE_TESTS` on the published models, then write and return the report."""
    models = {name: warehouse.table(name) for name in _KEY_COLUMNS}
    return warehouse.replace_table(TEST_REPORT_TABLE, run_data_tests(models))


def audit_warehouse(
    warehouse: Warehouse, raw_rates_table: str, as_of: datetime
) -> DataFrame:
    """Test a built warehouse without modifying its models. Write both reports and return their union.

    `CHECK_REPORT_TABLE` supplements `TEST_REPORT_TABLE` with counts of transactions with unknown
    users or no rates, symbols in `raw_rates_table` that are stale at `as_of`, and invalid KYC levels.
    """
    transactions = warehouse.table(STAGED_TRANSACTIONS)
    unknown_users = checks.find_unknown_users(
        transactions, warehouse.table(HISTORY_TABLE)
    )
    missing_rates = checks.find_currencies_without_rates(
        transactions, warehouse.table(STAGED_RATES)
    )
    stale_rates = checks.check_rate_freshness(
        warehouse.table(raw_rates_table), as_of
    ).filter("is_stale")
    violations = {
        (STAGED_TRANSACTIONS, "user_id", "relationships"): unknown_users,
        (STAGED_TRANSACTIONS, "source_currency", "relationships"): missing_rates,
        (raw_rates_table, "close_time", "freshness"): stale_rates,
    }
    violation_report = _build_report(
        df.agg(
            array(_build_result_struct(*check, "error", count("*"))).alias("results")
        )
        for check, df in violations.items()
    )
    kyc_report = run_data_tests(
        {STAGED_USERS: warehouse.table(STAGED_USERS)}, KYC_LEVEL_TESTS
    )
    check_report = warehouse.replace_table(
        CHECK_REPORT_TABLE, violation_report.unionByName(kyc_report)
    )
    return write_test_report(warehouse).unionByName(check_report)


def run_data_tests(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest] = WAREHOUSE_TESTS
) -> DataFrame:
    """Return one row per test with its `failures` count and `outcome` ('pass' or its severity).

    All tests on the same model share a single scan.
    """
    tests_by_model = defaultdict(list)
    for test in tests:
        tests_by_model[test.model].append(test)
    return _build_report(
        _run_model_tests(models[model], model_tests)
        for model, model_tests in tests_by_model.items()
    )


def _run_model_tests(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    columns = sorted({test.column for test in tests})
    # Each grouping set counts one column's values. The other columns' counts are null in that set.
    counts = [
        when(grouping(name) == 0, count("*")).alias(f"n_{name}") for name in columns
    ]
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(*counts)
    results = []
    for test in tests:
        failures = test.failures(col(test.column), col(f"n_{test.column}"))
        results.append(
            _build_result_struct(
                test.model, test.column, test.kind, test.severity, failures
            )
        )
    return value_counts.agg(array(*results).alias("results"))


def _build_result_struct(
    model: str, column: str, test_name: str, severity: str, failures: Column
) -> Column:
    return struct(
        lit(model.rpartition(".")[2]).alias("model"),
        lit(column).alias("column_name"),
        lit(test_name).alias("test_name"),
        lit(severity).alias("severity"),
        failures.alias("failures"),
    )


def _build_report(results: Iterable[DataFrame]) -> DataFrame:
    report = reduce(DataFrame.unionByName, results).select(inline("results"))
    outcome = when(col("failures") == 0, "pass").otherwise(col("severity"))
    return report.withColumn("outcome", outcome)


def log_test_results(report: DataFrame) -> bool:
    """Log each failed test in a stored report. Return True if none has error severity."""
    failed_tests = report.filter(col("outcome") != "pass").collect()
    for test in failed_tests:
        level = logging.ERROR if test.outcome == "error" else logging.WARNING
        qualified_column = f"{test.model}.{test.column_name}"
        logger.log(
            level,
            "%s on %s: %d failures",
            test.test_name,
            qualified_column,
            test.failures,
        )
    passed = all(test.outcome != "error" for test in failed_tests)
    if not passed:
        logger.error("the data tests failed")
    return passed
