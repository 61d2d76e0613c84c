"""The collector's ``public_metrics`` cell: a flat dictionary literal of counts.

Cells look like ``{'retweet_count': 3, 'like_count': 9}``. Keys are quoted
strings (single or double quotes); values are integers, ``None``, ``True``,
``False`` or ``null``. Any other cell (blank, ``oops``, ``[1]``, truncated,
nested or float values) reads as an empty dictionary. The literal is
recognised by one anchored regex and its pairs are pulled out with
``regexp_extract_all``, so no per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = "[ \\t\\n\\r]*"
_KEY = "(?:'[^'\\\\]*'|\"[^\"\\\\]*\")"
_VALUE = "(?:[+-]?[0-9]+|None|True|False|null)"
_PAIR = f"{_KEY}{_WS}:{_WS}{_VALUE}"
FLAT_DICT = f"^{_WS}\\{{{_WS}(?:{_PAIR}(?:{_WS},{_WS}{_PAIR})*{_WS},?)?{_WS}\\}}{_WS}$"
_PAIR_GROUPS = f"(?:'([^'\\\\]*)'|\"([^\"\\\\]*)\"){_WS}:{_WS}({_VALUE})"


def metric_pairs(cell: Column) -> Column:
    """Array of (key, value-text) structs of a well-formed cell, else an empty array."""
    ok = F.coalesce(cell.rlike(FLAT_DICT), F.lit(False))
    keys = F.zip_with(F.regexp_extract_all(cell, F.lit(_PAIR_GROUPS), 1),
                      F.regexp_extract_all(cell, F.lit(_PAIR_GROUPS), 2), lambda one, other: F.concat(one, other))
    values = F.regexp_extract_all(cell, F.lit(_PAIR_GROUPS), 3)
    pairs = F.arrays_zip(keys.alias("key"), values.alias("value"))
    empty = F.array().cast("array<struct<key:string,value:string>>")
    return F.when(ok, pairs).otherwise(empty)


def metric_present(pairs: Column, key: str) -> Column:
    return F.exists(pairs, lambda p: p["key"] == key)


def metric_value(pairs: Column, key: str) -> Column:
    """The integer of ``key`` (the last one if repeated); null for None/True/False/null."""
    matches = F.filter(pairs, lambda p: p["key"] == key)
    text = F.element_at(matches, -1)["value"]
    return F.when(F.size(matches) > 0,
                  F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint")))
