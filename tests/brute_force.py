"""Naive Python reference implementations of logic that is awkward to express in SQL."""

import csv
import json
import math
import re
import statistics
from collections import defaultdict
from datetime import date

from shelfcast.plans.history_sql import DAILY_HISTORY_BUILD
from shelfcast.sources.schemas import DAY_COLUMNS
from tests.compare import run_sql
from tests.shops import read_rows


def parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def split_line(line: str | None) -> list[str]:
    """Split a CSV line into fields; return an empty list if it is null, empty or badly quoted."""
    try:
        (fields,) = csv.reader([(line or "").replace("\r", "\0")], strict=True)
    except csv.Error:
        return []
    return [field.replace("\0", "\r") for field in fields]


def parse_upload_headers(lines: list[dict]) -> dict[int, list[str]]:
    header_lines = {
        line["upload_id"]: line["line"] or "" for line in lines if line["line_no"] == 1
    }
    upload_ids = {line["upload_id"] for line in lines}
    return {
        upload_id: split_line(header_lines.get(upload_id, "").removeprefix("\ufeff"))
        for upload_id in upload_ids
    }


def parse_uploads(lines: list[dict]) -> list[dict]:
    """Return each data line with its typed values and reject reason."""
    headers, parsed = parse_upload_headers(lines), []
    for line in lines:
        if line["line_no"] > 1 and line["line"]:
            try:
                values, reason = (
                    _parse_line(headers[line["upload_id"]], line["line"]),
                    None,
                )
            except ValueError as error:
                values, reason = dict.fromkeys(DAY_COLUMNS), str(error)
            parsed.append(line | values | {"reject_reason": reason})
    return parsed


def _require(condition, reason: str) -> None:
    if not condition:
        raise ValueError(reason)


def _parse_line(header: list[str], line: str) -> dict:
    _require(all(header.count(name) == 1 for name in DAY_COLUMNS), "bad_header")
    _require(len(split_line(line)) == len(header), "bad_shape")
    fields = dict(zip(header, split_line(line)))
    _require(parse_date(fields["date"]), "bad_date")
    _require(fields["sku"], "missing_sku")
    values = dict.fromkeys(DAY_COLUMNS) | {
        "date": parse_date(fields["date"]),
        "sku": fields["sku"],
    }
    for name, limit in {"sales": 2**63, "is_promo": 2**31}.items():
        if fields[name]:
            _require(re.fullmatch("-?[0-9]{1,99}", fields[name]), "bad_number")
            values[name] = int(fields[name])
            _require(-limit <= values[name] < limit, "bad_number")
    for name in ("discount", "price"):
        if fields[name]:
            values[name] = _parse_number(fields[name])
            _require(values[name] is not None, "bad_number")
    return values


def _parse_number(value) -> float | None:
    is_decimal = isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    is_number = is_decimal or type(value) in (int, float)
    return float(value) if is_number and math.isfinite(float(value)) else None


def decode_body(body: str | None) -> dict:
    """Decode a JSON forecast request into `forecast_days`, `items` and `reject_reason`."""
    try:
        return _parse_request(body) | {"reject_reason": None}
    except ValueError as error:
        return {"forecast_days": None, "items": None, "reject_reason": str(error)}


def _parse_request(body: str | None) -> dict:
    try:
        payload = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        payload = None
    _require(isinstance(payload, dict), "bad_json")
    items = payload.get("items")
    _require(
        isinstance(items, list) and all(isinstance(i, dict) for i in items), "bad_items"
    )
    for item in items:
        string_fields = [item.get(name) for name in ("sku", "promo_start", "promo_end")]
        _require(all(isinstance(field, str) for field in string_fields), "bad_field")
        _require(_parse_number(item.get("discount")) is not None, "bad_field")
        _require(isinstance(item.get("promo_type"), str | None), "bad_field")
    days = _parse_number(payload.get("forecast_days", 14))
    _require(
        days is not None and days.is_integer() and -(2**31) <= days < 2**31, "bad_days"
    )
    parsed_items = [
        {
            "sku": item["sku"],
            "promo_start": parse_date(item["promo_start"]),
            "promo_end": parse_date(item["promo_end"]),
            "discount": _parse_number(item["discount"]),
            "promo_type": item.get("promo_type", "discount"),
        }
        for item in items
    ]
    _require(
        all(item["promo_start"] and item["promo_end"] for item in parsed_items),
        "bad_date",
    )
    return {"forecast_days": int(days), "items": parsed_items}


def group_days_by_sku(data_dir: str) -> dict[str, list[dict]]:
    """Return each SKU's daily history, sorted by date."""
    days_by_sku = defaultdict(list)
    for day in run_sql(f"{DAILY_HISTORY_BUILD} ORDER BY date", data_dir):
        days_by_sku[day["sku"]].append(day)
    return days_by_sku


def compute_last_day_features(series: list[dict]) -> dict:
    """Compute the features for the last day of a series, using the training definitions."""
    *previous_rows, last_row = series
    day = last_row["date"]

    def compute_rolling(agg_func, column: str, window_size: int) -> float:
        values = [row[column] for row in previous_rows[-window_size:]]
        return (
            agg_func(values) if len(values) == window_size and None not in values else 0
        )

    return {
        "is_promo": last_row["is_promo"] or 0,
        "discount": last_row["discount"] or 0,
        "day_of_week": day.weekday(),
        "month": day.month,
        "is_weekend": int(day.weekday() > 4),
        "is_holiday": int(
            f"{day:%m%d}" in ("0101", "0107", "0308", "0501", "1201", "1231")
        ),
        **{
            f"lag_{k}": len(previous_rows) >= k and previous_rows[-k]["sales"] or 0
            for k in (1, 7, 14, 28)
        },
        "rolling_mean_7": compute_rolling(statistics.fmean, "sales", 7),
        "rolling_mean_14": compute_rolling(statistics.fmean, "sales", 14),
        "rolling_std_7": compute_rolling(statistics.stdev, "sales", 7),
        "days_since_promo": sum(row["is_promo"] == 0 for row in series) % 14,
        "promo_freq_28": compute_rolling(statistics.fmean, "is_promo", 28),
    }


def build_active_scorer(data_dir: str):
    """Return a function that scores a feature dict with the dataset's active supplied model."""
    model = max(read_rows(data_dir, "supplied_models"), key=lambda row: row["model_id"])
    all_trees = read_rows(data_dir, "model_trees")
    trees = [
        tree["nodes"] for tree in all_trees if tree["model_id"] == model["model_id"]
    ]

    def score_tree(nodes: list[dict], features: dict) -> float:
        node = nodes[0]
        while node["feature_ix"] is not None:
            goes_left = (
                features[model["feature_cols"][node["feature_ix"]]] <= node["threshold"]
            )
            node = nodes[node["left_ix" if goes_left else "right_ix"]]
        return node["leaf_value"]

    return lambda features: sum(score_tree(nodes, features) for nodes in trees)
