"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the malformed CSV lines and JSON bodies. Values are drawn from
small pools so that ties, duplicates and boundary values are common. User 1 is a skewed key, with a
third of the transactions and hundreds of KYC level changes.
"""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import (
    CANDLE_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    TRANSACTION_SCHEMA,
    USER_SCHEMA,
)

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

DAYS = [
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31),
    datetime(2024, 3, 31),
    datetime(2024, 4, 1),
    datetime(2024, 5, 1),
    datetime(2024, 5, 31),
    datetime(2024, 6, 1),
    datetime(2024, 6, 30),
]
HOURS = [day + hours * HOUR for day in DAYS for hours in (0, 1, 2, 23)]
OFFSETS = [
    timedelta(0),
    MICROSECOND,
    -MICROSECOND,
    timedelta(minutes=30),
    timedelta(milliseconds=-1),
]
CURRENCIES = [
    *("BTC", "BTC", "ETH", "USD", "USDT", " btc\t", " eth　", "usdt ", "BTCUSDT"),
    *("VND", "vnđ", "AAA", "BBB", "CCC", "DEAD", "ВТС", "", " ", None),
]
STATUSES = [
    *["completed"] * 8,
    *(
        " Completed ",
        "completed\t",
        "canceled",
        "CANCELED_BY_SYSTEM",
        "canceled_by_system",
    ),
    *('said "no", twice\\', "two\nlines\r\n", "#", "", None),
]
LEVELS = [
    "L0",
    "L1",
    "L2",
    "L0",
    "L1",
    "L2",
    " l1 ",
    "L1\t",
    "L3",
    "Ｌ２",
    "",
    "  ",
    None,
]
AMOUNTS = [
    1.0,
    2.0,
    0.25,
    90.0,
    100.0,
    110.0,
    4096.0,
    0.0,
    -3.0,
    math.nan,
    math.inf,
    None,
]
PRICES = [1.0, 50.0, 100.0, 100.0, 110.0, 0.0, -1.0, math.nan, -math.inf, None]
SYMBOLS = [
    "BTCUSDT",
    "BTCUSDT",
    "ETHUSDT",
    "USDTUSDT",
    "btcusdt",
    "USDT",
    "a/b=c %*é",
    "",
    None,
]


def _random_timestamp(rng: Random) -> datetime | None:
    return None if rng.random() < 0.05 else rng.choice(HOURS) + rng.choice(OFFSETS)


def _random_clustered_timestamp(rng: Random) -> datetime:
    return rng.choice(HOURS) + timedelta(seconds=20 * rng.randrange(90))


def _generate_transactions(rng: Random) -> list[tuple]:
    rows = []
    for index in range(7500):
        is_skewed_user = index % 3 == 0
        rows.append(
            (
                rng.choice([None, 7, *(rng.randrange(3000) for _ in range(18))]),
                1 if is_skewed_user else rng.choice([None, *range(2, 45)]),
                rng.choice(CURRENCIES),
                rng.choice(CURRENCIES),
                rng.choice(AMOUNTS),
                rng.choice(AMOUNTS),
                (
                    _random_clustered_timestamp(rng)
                    if is_skewed_user
                    else _random_timestamp(rng)
                ),
                rng.choice(STATUSES),
                rng.choice(DAYS) + rng.choice([timedelta(0), -MICROSECOND]),
            )
        )
    currency_chain = ["USD", "HOP1", "HOP2", "HOP3", "HOP4"]
    for source, destination in [
        *zip(currency_chain, currency_chain[1:], strict=False),
        ("LOST1", "LOST2"),
    ]:
        rows.append(
            (9000, 2, source, destination, 3.0, 7.0, DAYS[1], "completed", DAYS[1])
        )
    return rows + rng.sample(rows, 200)


def _generate_users(rng: Random, count: int) -> list[tuple]:
    user_ids = [None, *range(2, 40)]
    return [
        (
            rng.choice(user_ids),
            rng.choice(LEVELS),
            _random_timestamp(rng),
            rng.choice([None, *DAYS]),
        )
        for _ in range(count)
    ]


def _generate_extracts(rng: Random) -> list[tuple]:
    level_changes = [
        (1, rng.choice(LEVELS), None, _random_clustered_timestamp(rng))
        for _ in range(500)
    ]
    extract_dates = [
        date(2023, 12, 30),
        date(2024, 2, 1),
        date(2024, 4, 1),
        date(2024, 6, 1),
    ]
    rows = [
        (*row, rng.choice(extract_dates))
        for row in _generate_users(rng, 350) + level_changes
    ]
    return [*rows, (None, "L0", None, None, date(2024, 5, 1))]


def _generate_candles(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(450):
        open_time = rng.choice(HOURS) + rng.choice(
            [timedelta(0)] * 8 + [MICROSECOND, -2000 * HOUR]
        )
        close_time = open_time + rng.choice(
            [HOUR - timedelta(milliseconds=1), HOUR, HOUR / 2]
        )
        prices = [rng.choice(PRICES) for _ in range(8)]
        times = [rng.choice([None, *[time] * 12]) for time in (open_time, close_time)]
        num_trades = rng.choice([None, 1, 2])
        rows.append(
            (
                rng.choice(SYMBOLS),
                times[0],
                *prices[:5],
                times[1],
                prices[5],
                num_trades,
            )
            + (*prices[6:], 0)
        )
    return [*rows, *rows[:30], ("DEADUSDT", HOURS[0], *[None] * 11)]


def _generate_responses(rng: Random) -> list[tuple]:
    start_ms = 1_704_067_200_000
    interval_ms = 3_600_000
    malformed_bodies = [
        '[[1,"2"',
        "[1,2]",
        "[null]",
        '{"error":1}',
        "[[1]] x",
        "[[1],5]",
        "",
        None,
    ]

    def make_candle(open_ms) -> list:
        values = [
            rng.choice(["1.5", 2, "x", "", None, "1e3", "NaN"]) for _ in range(10)
        ]
        return [open_ms, *values, "0", "more"][: rng.choice([1, 9, 12, 12, 13])]

    rows = []
    for symbol in [
        "BTCUSDT",
        "ETHUSDT",
        "VNDUSDT",
        *(f"X{index}USDT" for index in range(40)),
    ]:
        always_succeeds = symbol in ("BTCUSDT", "ETHUSDT")
        end_ms = start_ms + rng.choice([0, 6, 12]) * interval_ms
        for cursor_ms in range(start_ms, start_ms + 12 * interval_ms, 2 * interval_ms):
            for attempt in [1] * always_succeeds or rng.sample(
                range(7), rng.randrange(2, 7)
            ):
                last_open_ms = rng.choice(
                    [cursor_ms + interval_ms] * 12
                    + [cursor_ms, cursor_ms - interval_ms, "soon", None]
                )
                valid_body = json.dumps(
                    [
                        make_candle(cursor_ms - 999 * interval_ms),
                        make_candle(last_open_ms),
                    ]
                )
                status, body = rng.choice(
                    [(200, valid_body)] * 9
                    + [
                        (200, "[]"),
                        (200, rng.choice(malformed_bodies)),
                        (200, rng.choice(malformed_bodies)),
                    ]
                    + [(429, "{}"), (500, valid_body), (None, None)]
                )
                response = (200, valid_body) if always_succeeds else (status, body)
                rows.append((symbol, cursor_ms, end_ms, attempt, *response))
    return rows


def _random_csv_field(rng: Random, column: str) -> str:
    timestamp = rng.choice(HOURS)
    if column.endswith(("_at", "_time")):
        local_time = (timestamp + 7 * HOUR).isoformat()
        pool = [str(timestamp)] * 9 + [
            f"{local_time}+07:00",
            f"{timestamp.isoformat()}.000001Z",
        ]
        pool += [
            f"{local_time[:16]}+0700",
            "2024-02-30 00:00:00",
            "2024-01-01",
            "never",
            "",
        ]
    elif column.endswith("_id") or column in ("num_trades", "ignore"):
        pool = [
            *map(str, range(1, 20)),
            '"5"',
            "-4",
            "1.0",
            "99999999999999999999",
            "u-1",
            "",
        ]
    elif column in ("status", "kyc_level", "symbol", "note") or column.endswith(
        "currency"
    ):
        values = {"status": STATUSES, "kyc_level": LEVELS, "symbol": SYMBOLS}.get(
            column, CURRENCIES
        )
        pool = [
            value for value in values if value is not None and not {*value} & {*'",\n'}
        ]
        pool += ['"a, ""b"""', '""']
    else:
        pool = ["1", "2.5", "100", "110.0", ".5", "-3", "1e2"] * 4
        pool += ['"1,000.5"', "1e999", "NaN", "1d", ""]
    return rng.choice(pool)


def _generate_file_archive(rng: Random, columns: list[str]) -> list[tuple]:
    headers = {
        "a plain+100%.csv": columns,
        "b/é[1]*.CSV": [column.upper() for column in reversed(columns)],
        "c": [*columns[:2], "note", *columns[2:]],
        "": columns[:-2] + columns[-1:],
        "_header only.csv": columns,
    }
    rows = []
    for file_name, header in headers.items():
        lines = [",".join(header)]
        for _ in range(0 if "only" in file_name else 120):
            fields = [_random_csv_field(rng, column.lower()) for column in header]
            malformed_lines = [
                fields[:2],
                [*fields, "x"],
                [*fields, ""],
                header,
                [""],
                [" "],
            ]
            lines.append(",".join(rng.choice([fields] * 15 + malformed_lines)))
        rows += [(file_name, 5 + 2 * index, line) for index, line in enumerate(lines)]
    rng.shuffle(rows)
    return rows


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables to `output_dir`. Tables not in `rows_by_table` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema, timestamp_utc=False))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Generate the edge-case input tables and write them to `output_dir`."""
    rng = Random(seed)
    return write_tables(
        output_dir,
        raw_transactions=_generate_transactions(rng),
        raw_users=[*_generate_users(rng, 70), (41, "L2", None, DAYS[2])],
        user_extracts=_generate_extracts(rng),
        raw_rates=_generate_candles(rng),
        rate_responses=_generate_responses(rng),
        transaction_files=_generate_file_archive(rng, TRANSACTION_SCHEMA.names),
        user_files=_generate_file_archive(rng, USER_SCHEMA.names),
        rate_files=_generate_file_archive(rng, CANDLE_SCHEMA.names),
    )
