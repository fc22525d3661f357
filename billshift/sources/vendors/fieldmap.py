"""Field maps: how a source's columns become target fields.

A field map is an ordered ``{target field: source}`` where the source is a
column name, a function returning a Column, or a :class:`Const`. :func:`map_fields` turns it
into one ``select``, so Catalyst prunes every unmapped source column at the
scan. Adding a new source system is writing one more map.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FieldSource = str | Column | int | float | None


class Const:
    """A constant value for a field (a plain string in a map names a column)."""

    def __init__(self, value):
        self.value = value


def _expr(source) -> Column:
    if callable(source) and not isinstance(source, Column):
        source = source()
    if isinstance(source, Column):
        return source
    if isinstance(source, Const):
        return F.lit(source.value)
    if isinstance(source, str):
        # Wire names such as 3.FIO hold dots that are part of the name.
        return F.col(source if source.startswith("`") or "." not in source else f"`{source}`")
    return F.lit(source)


def map_fields(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """Project ``df`` to the target fields of ``mapping``; values become text.

    ``LOGIN`` and ``PASSWORD`` become the ``login`` and ``password`` columns.
    Targets starting with '_' are helper columns and keep their type.
    """
    cols = []
    for target, source in mapping.items():
        name = {"LOGIN": "login", "PASSWORD": "password"}.get(target, target)
        expr = _expr(source) if name.startswith("_") else _expr(source).cast("string")
        cols.append(expr.alias(name))
    return df.select(*cols)


def with_static_fields(df: DataFrame, fields: Mapping[str, object]) -> DataFrame:
    """Set constant fields on every account, overriding extracted values."""
    return df.withColumns({k: F.lit(v).cast("string") for k, v in fields.items()})


def skip_fields(df: DataFrame, fields) -> DataFrame:
    """Leave fields out of the export; login and password always stay."""
    return df.drop(*[f for f in fields if f not in ("login", "password")])


def login_to_uid(df: DataFrame) -> DataFrame:
    """Use a login of digits as 1.UID where that field is falsy."""
    from billshift.functions.text import is_digits, truthy

    uid = F.col("`1.UID`") if "1.UID" in df.columns else F.lit(None).cast("string")
    return df.withColumn("1.UID", F.when(truthy(uid), uid).when(is_digits("login"), F.col("login")))


def first_present(*cols) -> Column:
    """The first value that is neither NULL nor ''."""
    return F.coalesce(*[F.nullif(_expr(c).cast("string"), F.lit("")) for c in cols])


def one_row_per_key(df: DataFrame, key: str | list[str], order) -> DataFrame:
    """Collapse repeats of ``key`` to the row with the greatest ``order`` (whole rows, never mixed).

    Pre-aggregated per task, so a key with many rows is no hot spot.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    if order is None:
        # No natural order: the greatest whole row wins, which is deterministic.
        order_col = F.struct(*[F.col(f"`{c}`") for c in others])
    elif isinstance(order, (list, tuple)):
        order_col = F.struct(*[_expr(o) for o in order])
    else:
        order_col = _expr(order)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), order_col).alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])


def key_records(df: DataFrame, order=None) -> DataFrame:
    """Give every account with a truthy login a record key, keeping repeated logins whole.

    White space in logins goes first, as in the written lines, so logins that
    differ only by it count as repeated and blank ones are dropped.
    The first holder of a login by ``order`` keeps the login as its key; later
    ones get login__2, login__3... Numbering is split across tasks, so a login
    repeated very often is no hot spot.
    """
    from billshift.functions.text import strip_white_space, truthy
    from billshift.operators.ranking import rank_within

    rows = df.withColumn("login", strip_white_space("login")).filter(truthy("login"))
    others = [c for c in rows.columns if c != "login"]
    if order is None:
        order_cols = [F.struct(*[F.col(f"`{c}`") for c in others])]
    elif isinstance(order, (list, tuple)):
        order_cols = [_expr(o) for o in order]
    else:
        order_cols = [_expr(order)]
    ranked = rank_within(rows, ["login"], order_cols, rank_col="_n")
    key = F.when(F.col("_n") == 1, F.col("login")).otherwise(F.concat(F.col("login"), F.lit("__"), F.col("_n").cast("string")))
    return ranked.withColumn("record_key", key).drop("_n")


def enrich(df: DataFrame, lookups) -> DataFrame:
    """A chain of left joins: each lookup is (table, left key, right key, live filter or None).

    The live filter (a soft-delete condition) applies to the lookup before the
    join, so an account survives when its lookup row is deleted.
    """
    out = df
    for table, left_key, right_key, live in lookups:
        right = table.filter(live) if live is not None else table
        out = out.join(right, out[left_key] == right[right_key], "left")
    return out
