"""Array literals and map lookups as column expressions.

Values are sent to the JVM as a single JSON string, which the optimizer constant-folds. `lit` would make
several JVM calls per element.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str = "string") -> Column:
    """Return the values as a constant array column."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def look_up(mapping: Mapping[str, str], key: Column) -> Column:
    """Return the mapped value for `key`, or null if the key is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(dict(mapping))), "map<string, string>"), key
    )
