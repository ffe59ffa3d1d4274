"""Result normalisation for comparing Spark rows with other engines' rows."""

from __future__ import annotations

import decimal
import math


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    return value


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def bag_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_bag(a, b) -> bool:
    return sorted(a, key=bag_key) == sorted(b, key=bag_key)
