"""Plain-Python versions of the message and JSON rules, for checking jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from kbflow.schemas import ENTRY_COLUMNS, camel_case

LONGS = {camel_case(n) for n, t in ENTRY_COLUMNS if t == "bigint"}
DATES = {camel_case(n) for n, t in ENTRY_COLUMNS if t == "timestamp"}


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def parse_json_date(text: str) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(text, "%b %d, %Y %I:%M:%S %p")
    except ValueError:
        return None


def entry_message(value: bytes | None) -> dict | None:
    """The parsed entry of a message, or None when malformed."""
    if value is None:
        return None
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("id"), str):
        return None
    for k in LONGS & obj.keys():
        v = obj[k]
        if v is None:
            continue
        if isinstance(v, bool) or not (isinstance(v, int) or (isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v))):
            return None
        obj[k] = int(v)
    for k in DATES & obj.keys():
        if obj[k] is not None:
            parsed = parse_json_date(obj[k]) if isinstance(obj[k], str) else None
            if parsed is None:
                return None
            obj[k] = parsed
    return obj


def words(text: str) -> list[str]:
    return [w for w in re.split(r"[^a-z0-9_]+", text.lower()) if w]


def json_date(value: dt.datetime) -> str:
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    hour = value.hour % 12 or 12
    return f"{value:%b} {value.day}, {value.year} {hour}:{value:%M:%S} {'AM' if value.hour < 12 else 'PM'}"


def entry_json_object(row: dict) -> dict:
    out = {}
    for name, sql_type in ENTRY_COLUMNS:
        v = row[name]
        if sql_type == "bigint":
            out[camel_case(name)] = 0 if v is None else v
        elif v is not None:
            out[camel_case(name)] = json_date(v) if sql_type == "timestamp" else v
    return out
