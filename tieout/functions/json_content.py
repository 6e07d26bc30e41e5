"""Compare JSON objects by content.

Spark's JSON readers accept invalid JSON and lose the distinction between numbers and strings, so this
step runs in Python, and only on strings that differ.
"""

import json
import re
import sys
from collections.abc import Hashable, Iterable
from decimal import Decimal
from itertools import chain
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ABSENT = ("absent",)
# Matches a string literal, a run of characters without quotes or brackets, or a single bracket.
_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]+|.', re.DOTALL)


def changed_json_keys(expected: Column, actual: Column) -> Column:
    """Return the sorted top-level keys that were added, removed or changed; null unless both are JSON objects.

    Key order, whitespace and escaping are ignored, numbers compare by value, and duplicate keys use the last value.
    """
    return pandas_udf(_changed_keys_batch, "array<string>")(expected, actual)


def _changed_keys_batch(expected: pd.Series, actual: pd.Series) -> pd.Series:
    return pd.Series(list(map(_changed_keys, expected, actual)), dtype=object)


def _changed_keys(
    expected_text: str | None, actual_text: str | None
) -> list[str] | None:
    content_ids = {}
    expected = _parse_object(expected_text, content_ids)
    actual = _parse_object(actual_text, content_ids)
    if expected is None or actual is None:
        return None
    changed_keys = (
        key
        for key in expected | actual
        if expected.get(key, _ABSENT) != actual.get(key, _ABSENT)
    )
    # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8 for Spark.
    return [
        key.encode(errors="backslashreplace").decode() for key in sorted(changed_keys)
    ]


def _parse_object(text: str | None, content_ids: dict[Hashable, int]) -> dict | None:
    """Parse a JSON object, interning nested arrays and objects in `content_ids` and replacing each with `[id]`.

    Equal content gets the same ID. Replacing innermost values first avoids recursion in parsing and comparison.
    """
    stack: list[list[str]] = [[]]
    try:
        for token in _JSON_TOKEN_PATTERN.findall(text or ""):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                content_id = content_ids.setdefault(
                    _to_hashable(_load(stack.pop())), len(content_ids)
                )
                stack[-1].append(f"[{content_id}]")
        value = _load(chain.from_iterable(stack)) if len(stack) == 2 else None
    except (ValueError, ArithmeticError):
        return None
    return value if isinstance(value, dict) else None


def _load(tokens: Iterable[str]) -> Any:
    return json.loads(
        "".join(tokens),
        parse_int=_parse_number,
        parse_float=_parse_number,
        parse_constant=_reject_constant,
    )


def _to_hashable(value: Any) -> Hashable:
    if isinstance(value, dict):
        return frozenset((key, _to_hashable(item)) for key, item in value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _parse_number(text: str) -> tuple[str, Decimal]:
    """Parse a number as a `Decimal` with a type tag, since `1 == True` in Python."""
    return "number", Decimal(text)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
