"""Join helpers on grouping keys where NULL is a group of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import NumericType, StringType


def group_columns(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with columns that group it as ``keys`` do but are never NULL, and their names.

    Rows grouped by these columns needn't move for ``join_on_groups``.  A number or
    text gets one column for its value and one that tells NULL from it; keys of
    other types stay as they are.
    """
    names = []
    for key in keys:
        kind = df.select(key).schema[0].dataType
        if isinstance(kind, (NumericType, StringType)):
            df = df.withColumns({f"_value_{key}": F.coalesce(key, F.lit(0).cast(kind)), f"_null_{key}": F.col(key).isNull()})
            names += [f"_value_{key}", f"_null_{key}"]
        else:
            names.append(key)
    return df, names


def join_on_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of each key column.

    The right side's keys are renamed first, so a frame derived from the left
    one (per-group totals joined back to their rows) never yields ambiguous
    columns.  For ``how='full_outer'`` the key columns are coalesced.  Keys that are
    never NULL are compared plainly, so a side already grouped by them isn't shuffled.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    nullable = {f.name for f in [*left.schema, *right.schema] if f.nullable}
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) if k in nullable else left[k] == renamed[f"_r_{k}"] for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    if how in ("full_outer", "outer", "full"):
        others = [c for c in joined.columns if c not in keys and not (c.startswith("_r_") and c[3:] in keys)]
        return joined.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys], *others)
    if how in ("right", "right_outer"):
        others = [c for c in joined.columns if c not in keys and not (c.startswith("_r_") and c[3:] in keys)]
        return joined.select(*[F.col(f"_r_{k}").alias(k) for k in keys], *others)
    return joined.drop(*[f"_r_{k}" for k in keys])
