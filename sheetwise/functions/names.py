"""Column naming: one snake_case rule shared by every snapshot job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_NON_ALNUM_RUN = re.compile(r"[\W_]+", re.UNICODE)


def snake_case(name: str) -> str:
    """Lower-case a source header into snake_case.

    An underscore goes before an upper-case letter that follows a lower-case
    one (``timeOnIce`` -> ``time_on_ice``); every run of other characters that
    are not letters or digits becomes one underscore; leading and trailing
    underscores are dropped (``date_time_GMT`` -> ``date_time_gmt``).
    """
    chars: list[str] = []
    previous = ""
    for ch in name:
        if ch.isupper() and previous.islower():
            chars.append("_")
        chars.append(ch)
        previous = ch
    lowered = "".join(chars).lower()
    return _NON_ALNUM_RUN.sub("_", lowered).strip("_")


def to_snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` by :func:`snake_case`; a clash is an error."""
    mapping = {c: snake_case(c) for c in df.columns}
    if len(set(mapping.values())) != len(mapping):
        raise ValueError(f"snake_case names clash: {mapping}")
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k != v})
