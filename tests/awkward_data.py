"""Generate small input tables with far more data quality issues than real vendor deliveries.

All data is synthetic, including the tickers, prices, holidays and malformed vendor text.
"""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketbars import schemas
from marketbars.schemas import BAR_SCHEMA, OHLCV_COLUMNS
from marketbars.vendors import INTL, VENDORS, VN, Vendor

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

SYMBOLS = {
    VN: ["AAA", "TWIN", "BOTH", "0050", "ĐA.B", "FLAT", "HALT", "NEW"],
    INTL: ["ZQIX0", "BOTH", "A/B", "^X=1", "NAN", "DOUBLING", "😀", "ＷＩＤＥ"],
}
HOLIDAYS = [
    (VN.source, date(2024, 10, 22)),
    (VN.source, date(2024, 10, 22)),
    (VN.source, date(2024, 2, 24)),
    (INTL.source, date(2024, 9, 16)),
    (VN.source, date(2024, 11, 21)),
    (INTL.source, date(2024, 11, 21)),
]
OUTAGES = {(INTL, date(2024, 11, 13)), (VN, date(2024, 12, 4))}

BAD_PRICES = [
    "",
    "1d",
    "0x10",
    "1,5",
    "inf",
    "NaN",
    "1e999",
    "-1",
    "0",
    "１２",
    "5\n",
    "\t5",
    None,
]
BAD_VOLUMES = ["12.0", "1e3", "-1", "9223372036854775808", "+", None]
BAD_DATES = ["2024-02-30", "2024-9-2", " 2024-09-02", "20240902", "", None]


def write_table(
    folder: Path, name: str, schema: schemas.Schema, rows: list[dict]
) -> None:
    """Write rows to ``<name>.parquet``, filling missing fields with null."""
    arrow_schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in schema.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet")


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write all nine input tables to ``folder``."""
    rng = random.Random(seed)
    raw_rows = _make_raw_rows(rng)
    write_table(folder, "raw_ohlcv", schemas.RAW_SCHEMA, raw_rows)
    write_table(
        folder, "landed_bars", schemas.LANDED_SCHEMA, _make_landed_rows(rng, raw_rows)
    )
    write_table(folder, "vn_extract", VN.extract_schema, _make_responses(rng, VN))
    extended_schema = {**INTL.extract_schema, "adj_close": "double"}
    write_table(folder, "intl_extract", extended_schema, _make_responses(rng, INTL))
    write_table(
        folder, "vendor_files", schemas.VENDOR_FILE_SCHEMA, _make_vendor_files()
    )
    write_table(
        folder, "bar_csv_files", schemas.SEED_FILE_SCHEMA, _make_seed_files(raw_rows)
    )
    write_table(folder, "symbol_universe", schemas.UNIVERSE_SCHEMA, _make_universe())
    holidays = [{"source": source, "date": day} for source, day in HOLIDAYS]
    write_table(folder, "market_holidays", schemas.HOLIDAY_SCHEMA, holidays)
    write_table(
        folder,
        "corporate_actions",
        schemas.CORPORATE_ACTION_SCHEMA,
        _make_corporate_actions(rng),
    )


def _days(rng: random.Random, start_date: date, end_date: date) -> list[date]:
    """Return all weekdays in the inclusive range, plus a small random sample of weekend days."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() < 5 or rng.random() < 0.02]


def _random_ohlcv(rng: random.Random, close: float) -> dict:
    return {
        "open": close * rng.uniform(0.99, 1.01),
        "high": close * rng.uniform(1.008, 1.03),
        "low": close * rng.uniform(0.97, 0.992),
        "close": close,
        "volume": int(rng.lognormvariate(9, 0.6)),
    }


def _make_raw_rows(rng: random.Random) -> list[dict]:
    days = _days(rng, date(2023, 9, 1), date(2024, 11, 29))
    market_returns = {day: rng.gauss(0, 0.02) for day in days}
    rows = []
    for vendor, symbols in SYMBOLS.items():
        for symbol in [*symbols, "unwatched", ""]:
            close = rng.uniform(20, 200)
            volatility = rng.choice([0.004, 0.004, 0.03])
            for day_index, day in enumerate(days):
                close *= math.exp(market_returns[day] + rng.gauss(0, volatility))
                close_overrides = {"FLAT": 50.0, "DOUBLING": 2.0 ** (day_index - 150)}
                if _is_traded(rng, symbol, day):
                    row = _random_ohlcv(rng, close_overrides.get(symbol, close))
                    loaded_at = datetime.combine(day, time(16, 30))
                    key = {"source": vendor.source, "symbol": symbol, "date": day}
                    rows += _inject_faults(rng, row | key | {"loaded_at": loaded_at})
    rng.shuffle(rows)
    return rows


def _is_traded(rng: random.Random, symbol: str, day: date) -> bool:
    if symbol == "HALT":
        return not date(2024, 3, 1) < day < date(2024, 11, 20)
    if symbol == "NEW":
        return day > date(2024, 9, 20)
    return symbol == "DOUBLING" or rng.random() > 0.03


def _inject_faults(rng: random.Random, row: dict) -> list[dict]:
    """Randomly corrupt a raw row, shift its load time, and add reloads or cross-source copies."""
    if row["symbol"] in ("NAN", "0050") and rng.random() < 0.04:
        corrupt_prices = [math.nan, math.inf, -math.inf, 0.0, -1.0, row["close"] * 10]
        row[rng.choice(["close", "close", "high", "low"])] = rng.choice(corrupt_prices)
    if row["symbol"] == "FLAT" and rng.random() < 0.97 or rng.random() < 0.01:
        row["volume"] = 0 if row["symbol"] == "FLAT" else rng.choice([0, -5, 2**40])
    if rng.random() < 0.04:
        # 02:30 on 10 March 2024 falls in the DST gap of the test session's time zone.
        shifted_times = [
            row["loaded_at"] + timedelta(days) for days in (-2, 11, 35, 70)
        ]
        on_the_hour = [datetime.combine(row["date"], time(hour)) for hour in (0, 6, 18)]
        row["loaded_at"] = rng.choice(
            [*shifted_times, *on_the_hour, datetime(2024, 3, 10, 2, 30)]
        )
    versions = [row]
    while rng.random() < {"DOUBLING": 0, "ZQIX0": 0.6}.get(row["symbol"], 0.05):
        changes = [
            {},
            {"volume": rng.randrange(100_000)},
            {"close": row["close"] * 1.001},
            {"open": row["open"] / 2, "volume": rng.randrange(100_000)},
            {"close": math.nan},
            {"source": rng.choice(["YFinance", "manual upload", ""])},
        ]
        if row["symbol"] != "FLAT":
            changes.append(
                {"close": row["close"] * 0.999, "volume": rng.randrange(100_000)}
            )
        delay = timedelta(days=rng.choice([0, 1, 3, 45]))
        versions.append(
            row | rng.choice(changes) | {"loaded_at": row["loaded_at"] + delay}
        )
    return versions


def _make_landed_rows(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    raw_by_key = {(row["source"], row["symbol"], row["date"]): row for row in raw_rows}
    faults = [
        {"close": None},
        {"open": math.nan},
        {"high": math.inf},
        {"low": 0.0},
        {"volume": -1},
        {"symbol": "OTHER"},
        {"date": None},
        {"file_columns": [*BAR_SCHEMA, "extra"]},
        {"file_columns": ["Close", *list(BAR_SCHEMA)[:-2]]},
        {"file_columns": []},
    ]
    rows = []
    for day in _days(rng, date(2024, 10, 21), date(2024, 12, 6)):
        for vendor in VENDORS:
            coverage = (
                0.3
                if (vendor, day) in OUTAGES
                else rng.choice([0, 0.9, 0.9, 0.9, 1, 1, 1, 1])
            )
            for symbol in [*SYMBOLS[vendor], "unwatched"]:
                if rng.random() >= coverage:
                    continue
                key = (vendor.source, symbol, day)
                row = raw_by_key.get(key) if rng.random() < 0.9 else None
                load_lag = rng.choice([0, 0.25, 3600, 86_400, 86_400.000001, -1])
                row = {
                    **(row or _random_ohlcv(rng, 100.0)),
                    **dict(zip(schemas.RAW_KEY + schemas.PATH_KEY, key * 2)),
                    "written_at": datetime.combine(day, time(16, 30))
                    - timedelta(seconds=load_lag),
                    "file_columns": list(BAR_SCHEMA),
                    **(rng.choice(faults) if rng.random() < 0.04 else {}),
                }
                rewritten = row | {"written_at": row["written_at"] + timedelta(days=20)}
                rows += rng.choices([[row], [row, row], [row, rewritten]], [18, 1, 1])[
                    0
                ]
    return [*rows, rows[0] | {"path_source": ""}]


def _make_responses(rng: random.Random, vendor: Vendor) -> list[dict]:
    fetches = []
    for day in _days(rng, date(2024, 9, 2), date(2024, 12, 6)):
        if (vendor.source, day) in HOLIDAYS:
            continue
        symbols = SYMBOLS[vendor][:3] if (vendor, day) in OUTAGES else SYMBOLS[vendor]
        for symbol in [*symbols, "unwatched"]:
            fetched_at = datetime.combine(day, time(16, 15))
            bar = {"day": day, **_random_ohlcv(rng, rng.uniform(20, 200))}
            fetches.append((symbol, fetched_at, [bar]))
            while rng.random() < 0.2:
                fetched_at += timedelta(
                    seconds=rng.choice([0, 60, 1800, 1800.000001, 40 * 86_400])
                )
                revised_bar = {"day": day, **_random_ohlcv(rng, 77.0)}
                earlier_bar = revised_bar | {"day": day - timedelta(7)}
                fetches.append(
                    (
                        symbol,
                        fetched_at,
                        rng.choice(
                            [[bar], [revised_bar], [bar, revised_bar], [earlier_bar]]
                        ),
                    )
                )

    rows = []
    for fetch_id, (symbol, fetched_at, bars) in zip(
        rng.sample(range(10**6), len(fetches)), fetches
    ):
        for row_no, bar in enumerate(bars, 1):
            padded_symbol = f"\N{IDEOGRAPHIC SPACE}{symbol}\t"
            metadata = {
                "fetch_id": fetch_id,
                "row_no": row_no,
                "fetched_at": fetched_at
                + timedelta(hours=rng.choice([0, 0, 0, 2]) * (row_no - 1)),
                "symbol": rng.choice([symbol, symbol, symbol.lower(), padded_symbol]),
            }
            rows.append(metadata | _to_vendor_format(rng, vendor, bar))
    malformed_row = {
        "fetch_id": -1,
        "fetched_at": datetime(2024, 3, 10, 2, 30),
        "symbol": "AAA",
    }
    return rows + [malformed_row | {"row_no": row_no} for row_no in range(14, 0, -1)]


def _to_vendor_format(rng: random.Random, vendor: Vendor, bar: dict) -> dict:
    day = f"{bar['day']}{rng.choice(['', 'T00:00:00+07:00', ' 23:00:00-05:00'])}"
    if vendor.number_type == "string":
        price_formats = ["{:.2f}", " {:.2f} ", "+{:.2f}", "{:.4e}", "{:.0f}."]
        row = {
            name: rng.choice(price_formats).format(bar[name])
            for name in schemas.PRICE_COLUMNS
        }
        row["volume"] = rng.choice(["{}", " {} ", "+{}", "00{}"]).format(bar["volume"])
        bad_prices = BAD_PRICES
        bad_volumes = [*BAD_VOLUMES, "-0"]
    else:
        row = {name: bar[name] for name in schemas.PRICE_COLUMNS} | {
            "volume": bar["volume"] + 0.9
        }
        bad_prices = [math.nan, math.inf, 0.0, -1.0, None]
        bad_volumes = [math.nan, math.inf, -1.0, -0.5, 2.0**63, None]
    faults = [
        {rng.choice(schemas.PRICE_COLUMNS): rng.choice(bad_prices)},
        {"volume": rng.choice(bad_volumes)},
        {vendor.day_column: rng.choice(BAD_DATES)},
        {"symbol": rng.choice([None, " \xa0"])},
    ]
    return (
        row
        | {vendor.day_column: day}
        | (rng.choice(faults) if rng.random() < 0.012 else {})
    )


def _make_vendor_files() -> list[dict]:
    vn_header = "time,open,high,low,close,volume"
    intl_header = "Open,High,Low,Close,Volume"
    line = "2024-09-02,1,2,.5,1.5e0,10"
    bodies = [
        (VN.source, f"\n\r\n{vn_header}\r\n\r\n{line}\n{line},surplus"),
        (
            VN.source,
            "volume,close,close,low,high,open,time\n7, 4 ,x,3,2,1,2024-09-02T09:00:00",
        ),
        (VN.source, f"{vn_header}\n{line}\r"),
        (VN.source, f"{vn_header}\n{line}\n2024-09-03,1,2"),
        (VN.source, f"{vn_header}\nTicker,A,A,A,A,A\n{line}"),
        (VN.source, f"{vn_header.upper()}\n{line}"),
        (VN.source, vn_header),
        (VN.source, None),
        *(
            (VN.source, f"{vn_header}\n2024-09-02,1,2,1,{price or ''},10")
            for price in BAD_PRICES
        ),
        (INTL.source, f"Price,{intl_header}\nTicker,A,A,A,A,A\n{line}"),
        (INTL.source, f"{intl_header},Date\n1,2,3,4,5,2024-09-02"),
        (INTL.source, f"{intl_header}\n1,2,3,4,5"),
        (INTL.source, f"Date,{intl_header}\nTicker"),
        (INTL.source, ""),
        ("other", f"{vn_header}\nTicker\n{line}"),
    ]
    files = [
        {"source": source, "symbol": " đa.b", "body": body} for source, body in bodies
    ]
    files += [files[0] | {"symbol": None}, files[0] | {"symbol": "\t"}]
    metadata = {"received_at": datetime(2024, 9, 3)}
    return [
        file | metadata | {"file_id": file_id} for file_id, file in enumerate(files)
    ]


def _make_seed_files(raw_rows: list[dict]) -> list[dict]:
    header = ",".join(BAR_SCHEMA)
    line = "vnstock,0050,2024-01-02,1.,+.5,-1e2,0,-7"
    dual_listed_lines = [
        ",".join(str(row[name]) for name in BAR_SCHEMA)
        for row in raw_rows
        if row["symbol"] == "BOTH"
        and row["source"]
        and math.isfinite(sum(row[column] for column in OHLCV_COLUMNS))
    ]
    malformed_lines = [
        line.replace("0050", ""),
        line.replace("01-02", "02-30"),
        line.replace("01-02", "01-02 00:00"),
        line.replace("1.,", " 1,"),
        line.replace("-7", "7.0"),
        f"{line},",
        f"{line}\r",
    ]
    bodies = [
        "\n".join([header, *dual_listed_lines]),
        f"\n{header}\r\n{line}\r\n\r\n{line}\nother, ,2024-01-02,1,1,1,1,1",
        header,
        "",
        f"{header} \n{line}",
        *(f"{header}\n{line}\n{bad_line}" for bad_line in malformed_lines),
    ]
    return [{"csv_id": csv_id, "body": body} for csv_id, body in enumerate(bodies)]


def _make_corporate_actions(rng: random.Random) -> list[dict]:
    split_ratios = [None, None, None, 1.0, 2.0, 0.2, 1.1, 0.0, -2.0, math.nan, math.inf]
    dividends = [None, None, None, 0.0, 0.5, 2.0, -1.0, math.nan, 1e9]
    rows = []
    for vendor, symbols in SYMBOLS.items():
        for symbol in [*symbols, " aaa\xa0", " ", None, "UNKNOWN"] * 8:
            ex_date = date(2025, 1, 10) - timedelta(
                rng.randrange(rng.choice([90, 520]))
            )
            announced_at = datetime.combine(ex_date, time()) - timedelta(
                rng.choice([30, 5, -60])
            )
            key = {
                "source": rng.choices([vendor.source, "YFinance"], [20, 1])[0],
                "symbol": symbol,
                "ex_date": rng.choices([ex_date, None], [20, 1])[0],
            }
            for delay in rng.choice([[0], [0], [0, 0], [0, 100]]):
                terms = {
                    "split_ratio": rng.choice(split_ratios),
                    "dividend": rng.choice(dividends),
                }
                rows.append(
                    key | terms | {"announced_at": announced_at + timedelta(delay)}
                )
    rng.shuffle(rows)
    return [row | {"action_id": action_id} for action_id, row in enumerate(rows)]


def _make_universe() -> list[dict]:
    entries = [
        (vendor.source, symbol) for vendor in VENDORS for symbol in SYMBOLS[vendor]
    ]
    entries += [
        (VN.source, " aaa\xa0"),
        (VN.source, " "),
        ("third", "AAA"),
        (INTL.source, "NEVER"),
    ]
    return [{"source": source, "symbol": symbol} for source, symbol in entries]
