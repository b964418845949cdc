"""Joins on segment keys.

A missing class is a segment of its own, so segment keys join with null-safe
equality.  Spark plans ``<=>`` as an ordinary equi-join key, so these joins still
hash-partition or broadcast like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runoff.session import materialize

BROADCAST_ROWS = 10_000


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column.

    Key columns come from the left side (from the right side for a right join, from
    whichever side has the row for a full join).
    Non-key columns of both sides must have distinct names.
    """
    keys = list(keys)
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`")) for k in keys]
    if not cond:
        raise ValueError("join_keys needs at least one key column")
    joined = lhs.join(rhs, cond, how)
    sides = {"right": ["_r"], "full": ["_l", "_r"]}.get(how, ["_l"])
    key_cols = [F.coalesce(*[F.col(f"{side}.`{k}`") for side in sides]).alias(k) for k in keys]
    rest_l = [F.col(f"_l.`{c}`") for c in left.columns if c not in keys]
    rest_r = [] if how in ("left_anti", "left_semi", "anti", "semi") else [
        F.col(f"_r.`{c}`") for c in right.columns if c not in keys
    ]
    return joined.select(*key_cols, *rest_l, *rest_r)


def as_list(by: str | Sequence[str]) -> list[str]:
    """Normalise a segment specification to a list of column names."""
    return [by] if isinstance(by, str) else list(by)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Write a table of one row per group and mark it for broadcast if it has at most ``rows`` rows.

    Joining it then moves none of the other side's rows.  A larger one is left to Spark's
    own choice of join.
    """
    written = materialize(df)
    return F.broadcast(written) if written.count() <= rows else written
