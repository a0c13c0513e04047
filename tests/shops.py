"""Small synthetic shop datasets for tests. The data quality issues in them are intentional."""

import json
import random
from datetime import date, datetime, time, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.operators.features import MODEL_INPUTS
from shelfcast.plans.shop import TABLES

LAST_DAY = date(2025, 1, 12)
HEADER = "date,sku,sales,is_promo,discount,price"

# Length of each SKU's sales history, in days.
HISTORY_DAYS_BY_SKU = {
    "BUSY": 240,
    "A": 240,
    "a": 200,
    " A ": 100,
    "007": 29,
    "comma,sku": 28,
    'quo"te': 27,
    "sl/ash\\": 14,
    "line\nbreak": 8,
    "NULL": 7,
    "Молоко": 6,
    "x" * 200: 1,
    "": 90,
    "\u00e9": 70,
    "e\u0301": 70,
    "\uff21": 70,
    "\U0001f95b": 70,
}


def write_rows(path: Path, rows: list[tuple], schema: str) -> str:
    """Write rows to a Parquet file and return its path."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)


def write_shop(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all shop tables and return the directory. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a shop table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def days_ago(days: int) -> date:
    """Return the date the given number of days before LAST_DAY, the end of the history."""
    return LAST_DAY - timedelta(days)


def at(day: date, hours: float = 0) -> datetime:
    """Return the timestamp the given number of hours after the start of the day."""
    return datetime.combine(day, time()) + timedelta(hours=hours)


def make_clean_history(skus: int, days: int, seed: int = 1) -> list[tuple]:
    """Generate a clean daily sales history with SKU, weekend and discount effects."""
    rng = random.Random(seed)
    rows = []
    for sku_ix in range(skus):
        for day in map(days_ago, range(days)):
            discount = rng.choice([0.0] * 8 + [10.0, 30.0])
            demand = (
                40
                * (1 + sku_ix % 5)
                * (1 + (day.weekday() > 4) / 2)
                * (1 + discount / 40)
            )
            sales = round(demand * rng.uniform(0.7, 1.3))
            rows.append(
                (
                    day,
                    f"S{sku_ix:03d}",
                    sales,
                    int(discount > 0),
                    discount,
                    100 - discount,
                )
            )
    return rows


@cache
def long_requests() -> list[tuple]:
    """Return five requests: typical, long-horizon, date-overflowing, many-item and empty."""
    item = {
        "sku": "A",
        "promo_start": "2025-01-13",
        "promo_end": "2027-01-01",
        "discount": 20.0,
    }
    sizes = [(7, 1), (100_000, 1), (2**31 - 1, 1), (5000, 300), (2**31 - 1, 0)]
    return [
        (ix, at(LAST_DAY), days, [item] * n_items)
        for ix, (days, n_items) in enumerate(sizes, 1)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate shop tables with nulls, duplicates, ties, gaps, late data and edge-case SKUs."""
    rng = random.Random(7)
    requests = _make_requests(rng)
    tables = {
        "sales_history": _make_reports(rng),
        "sales_corrections": _make_corrections(rng),
        "forecast_requests": requests,
        "request_bodies": [_to_request_body(*request) for request in requests],
        "forecast_archive": _make_forecast_archive(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    duplicate_free_tables = {
        "stock_counts": _make_stock_counts(rng),
        "upload_lines": _make_upload_lines(rng),
    }
    return tables | duplicate_free_tables | make_model_tables()


def make_model_tables() -> dict[str, list[tuple]]:
    """Generate two valid supplied models (the newer is active) and three invalid ones."""
    rng = random.Random(3)
    declared_features = {
        1: MODEL_INPUTS,
        2: ["lag_1", "Lag_7", None, "weather", "weather"],
        3: ["lag_1"],
        4: ["lag_7", "discount"],
        9: MODEL_INPUTS[::-1],
    }
    tree_features = {
        2: MODEL_INPUTS[:1],
        3: MODEL_INPUTS,
        4: declared_features[4],
        7: MODEL_INPUTS,
        9: declared_features[9],
    }
    trees = [
        (model_id, _make_tree(rng, names))
        for model_id, names in tree_features.items()
        for _ in range(8)
    ]
    return {
        "supplied_models": [
            (m, at(days_ago(m)), declared_features[m], 7.5 + m, None)
            for m in declared_features
        ],
        "model_trees": [(tree_id, *tree) for tree_id, tree in enumerate(trees)],
    }


def _maybe_corrupt(rng: random.Random, value, *corrupt_values):
    return rng.choice(corrupt_values) if rng.random() < 0.04 else value


def _random_sku(rng: random.Random) -> str:
    return rng.choice([*HISTORY_DAYS_BY_SKU, "unknown", *["BUSY"] * 9])


def _make_day_values(rng: random.Random, day: date) -> tuple:
    discount = rng.choice([10.0, 20.0, 50.0]) if day.toordinal() % 11 < 3 else 0.0
    return (
        (
            0
            if day.day in (4, 5)
            else _maybe_corrupt(rng, rng.randint(20, 60), None, 0, -3, 900)
        ),
        _maybe_corrupt(rng, int(discount > 0), None, 2, -1),
        _maybe_corrupt(rng, discount, None, -5.0, 15.0, 80.0),
        _maybe_corrupt(rng, 50 - discount / 2, None, 0.0, 7.25, 99.5),
    )


def _make_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for sku, history_days in HISTORY_DAYS_BY_SKU.items():
        stale_days = 75 if sku == "a" else 0
        for day in map(days_ago, range(stale_days, stale_days + history_days)):
            n_reports = (
                8
                if sku == "BUSY"
                else _maybe_corrupt(rng, 1, 0, 2) if history_days > 30 else 1
            )
            for _ in range(n_reports):
                hours = rng.choice([9, 12, 24, 24, 26, 26, 60, 400])
                rows.append((day, sku, *_make_day_values(rng, day), at(day, hours)))
    rows += [
        (days_ago(offset), "constant", 5, 0, 0.0, 2.0, at(LAST_DAY))
        for offset in range(40)
    ]
    for day, sku in [
        (None, "A"),
        (days_ago(-30), None),
        (None, None),
        (None, "undated"),
    ]:
        rows.append((day, sku, 3, 0, 0.0, 1.0, at(LAST_DAY)))
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _make_corrections(rng: random.Random) -> list[tuple]:
    rows = [(at(LAST_DAY, 99), True, LAST_DAY, "x" * 200, None, None, None, None)]
    for _ in range(150):
        day = days_ago(rng.randint(-3, 25))
        sku = rng.choice(["BUSY", "A", "007", "", "new"])
        key = _maybe_corrupt(rng, day, None), _maybe_corrupt(rng, sku, None)
        corrected_at = at(LAST_DAY, rng.randint(0, 2))
        rows.append(
            (corrected_at, rng.random() < 0.3, *key, *_make_day_values(rng, day))
        )
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _make_item(rng: random.Random, first_day: date) -> dict:
    start = first_day + timedelta(_maybe_corrupt(rng, rng.randint(-4, 10), -900))
    return {
        "sku": _random_sku(rng),
        "promo_start": str(start),
        "promo_end": str(start + timedelta(rng.randint(-1, 8))),
        "discount": _maybe_corrupt(
            rng, rng.choice([5.0, 10.0, 20.0, 50.0]), 0.0, -70.0, 95.0
        ),
        "promo_type": rng.choice(["discount", "bundle", None]),
    }


def _make_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(60):
        first_day = days_ago(rng.randint(-5, 60))
        items = [
            _make_item(rng, first_day)
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 12]))
        ]
        horizon = rng.choice([None, None, -1, 0, 1, 7, 7, 30, 45])
        rows.append((at(first_day, rng.choice([0, 2, 9, 10.5])), horizon, items))
    valid_item = _make_item(rng, LAST_DAY)
    rows.append(
        (at(LAST_DAY), 3, [valid_item | {"sku": sku} for sku in HISTORY_DAYS_BY_SKU])
    )
    invalid_dates = [
        "2025-02-30",
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05T00:00",
        "",
    ]
    invalid_items = [
        None,
        *[valid_item | {name: None} for name in ("sku", "promo_end", "discount")],
    ]
    invalid_items += [valid_item | {"promo_start": text} for text in invalid_dates]
    rows += [(at(LAST_DAY), 7, [valid_item, item]) for item in invalid_items] + [
        (at(LAST_DAY), 7, None)
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _to_request_body(
    request_id: int, received_at: datetime, forecast_days: int | None, items
) -> tuple:
    horizon = {} if forecast_days is None else {"forecast_days": forecast_days}
    return request_id, received_at, json.dumps({"items": items, **horizon})


def _make_forecast_archive(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        issue_date = days_ago(rng.randint(0, 80))
        forecast_key = _random_sku(rng), issue_date + timedelta(rng.randint(-2, 16))
        promotion = rng.choice([(False, 0.0), (True, 20.0)])
        units = rng.randint(0, 400) / 4
        rows.append(
            (
                rng.choice(["v1", "V1", "v2"]),
                at(issue_date, 9),
                *forecast_key,
                units,
                *promotion,
            )
        )
    rows += [
        (tag, at(LAST_DAY), "constant", LAST_DAY, 5.25, False, 0.0)
        for tag in ("v3", "v4")
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _make_stock_counts(rng: random.Random) -> list[tuple]:
    return [
        (
            row_id,
            _maybe_corrupt(rng, _random_sku(rng), None),
            at(days_ago(rng.randint(0, 50)), rng.choice([0, 0, 18])),
            _maybe_corrupt(rng, rng.randint(0, 200), None, -20),
        )
        for row_id in range(200)
    ]


def _make_upload_lines(rng: random.Random) -> list[tuple]:
    valid_line = "2025-01-05,A,3,0,0,9.5"
    edge_case_lines = [
        *[
            None,
            "",
            " ",
            valid_line,
            valid_line,
            valid_line + ",",
            "2025-01-05,A,3",
            valid_line + "\r",
            HEADER,
        ],
        *['2025-01-05,"a,""b""",,,,', '"2025-01-05"," A ","-0","1","5.50",""'],
        *[
            f"2025-01-05,{sku},3,0,0,1"
            for sku in ('"open', '"a"b', '""', "", "y" * 50_000)
        ],
        *[
            f"{day},A,3,0,0,1"
            for day in ("2025-02-30", "2025-1-5", "05.01.2025", "0000-01-01", "")
        ],
        *[
            f"2025-01-06,A,{n},0,0,1"
            for n in ("3.0", "+3", " 3", "٣", "many", 2**63 - 1, 2**63)
        ],
        *[f"2025-01-07,A,3,{2**31},0,1", f"2025-01-07,A,3,{-(2**31)},0,1"],
        *[
            f"2025-01-08,A,3,0,0,{n}"
            for n in ('"1,5"', "1e3", ".5", "5.", "NaN", "9" * 400)
        ],
    ]
    files = [
        [HEADER, *edge_case_lines],
        ["\ufeff" + HEADER, valid_line],
        [
            '"price","sku",note,date,sales,is_promo,discount,note',
            "2.5,B,x,2025-01-05,7,1,10,y",
        ],
        *[
            [header, valid_line]
            for header in (
                HEADER.title(),
                HEADER.replace(",", ";"),
                valid_line,
                None,
                "",
            )
        ],
        *[
            [header, valid_line]
            for header in (HEADER[:-6], HEADER + ",sku", '"' + HEADER)
        ],
        [HEADER],
    ]
    for _ in range(6):
        keys = [f"{days_ago(rng.randint(0, 9))},{rng.choice('AB')}" for _ in range(15)]
        files.append([HEADER, *[f"{key},{rng.randint(0, 99)},0,0,1" for key in keys]])
    headerless_rows = [(len(files), 2, at(LAST_DAY), valid_line)]
    return headerless_rows + [
        (upload_id, line_number, at(LAST_DAY, upload_id % 3), line)
        for upload_id, lines in enumerate(files)
        for line_number, line in enumerate(lines, start=1)
    ]


def _make_tree(
    rng: random.Random, feature_names: list[str], n_splits: int = 7
) -> list[dict]:
    def make_split_node(node_ix: int) -> dict:
        feature_ix = rng.randrange(len(feature_names))
        is_magnitude = feature_names[feature_ix].startswith(
            ("lag", "rolling", "discount")
        )
        is_fraction = feature_names[feature_ix].startswith(("is_", "promo_freq"))
        threshold = rng.uniform(0, 50 if is_magnitude else 0.5 if is_fraction else 8)
        children = {"left_ix": 2 * node_ix + 1, "right_ix": 2 * node_ix + 2}
        return {"feature_ix": feature_ix, "threshold": threshold, **children}

    # Multiples of 1/8 sum exactly in any order and often produce ties when rounded to two decimals.
    leaves = [{"leaf_value": rng.randint(-100, 140) / 8} for _ in range(n_splits + 1)]
    return [*map(make_split_node, range(n_splits)), *leaves]
