"""Strict parsing and grouping helpers in pure Python."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal


def number(text: str | None) -> Decimal | None:
    is_number = text is not None and re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text
    )
    return Decimal(text) if is_number else None


def parse_quantity(text: str | None) -> Decimal | None:
    value = number(text)
    return (
        value.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if value is not None and abs(value) < 10**14
        else None
    )


def parse_integer(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"[+-]?\d+", text) else None


def parse_timestamp(
    text: str | None, fmt: str = "%Y-%m-%dT%H:%M:%S", padded: bool = True
) -> datetime | None:
    try:
        value = datetime.strptime(text or "", fmt)
    except ValueError:
        return None
    return value if not padded or value.strftime(fmt) == text else None


def day(text: str | None, fmt: str = "%Y-%m-%d") -> date | None:
    value = parse_timestamp(text, fmt)
    return value and value.date()


def date_range(dates: Iterable[date]) -> list[date]:
    dates = list(dates)
    return [
        min(dates) + timedelta(n) for n in range((max(dates) - min(dates)).days + 1)
    ]


def groups(rows: Iterable[dict], *keys: str) -> list[tuple[dict, list[dict]]]:
    rows_by_key = defaultdict(list)
    for row in rows:
        rows_by_key[tuple(row[key] for key in keys)].append(row)
    return [
        (dict(zip(keys, key_values)), group_rows)
        for key_values, group_rows in rows_by_key.items()
    ]


def non_null_values(rows: Iterable[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def pick(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}
