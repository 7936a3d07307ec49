"""General relational operators used across the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def find_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys that occur on more than one row, with their row count ``copies``.

    A plain grouping: Spark aggregates partially on the map side, so only one row per
    key and partition crosses the shuffle, even for a very hot key.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def drop_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove every row whose non-NULL key occurs more than once; NULL keys never repeat.

    NULL-key rows bypass the anti join entirely, so they cannot pile up in one
    shuffle partition; the repeated-key set is small after aggregation and AQE
    broadcasts it when its measured size allows, else the join sort-merges.
    """
    null_keys = df.filter(F.col(key).isNull())
    keyed = df.filter(F.col(key).isNotNull())
    repeated = find_repeated_keys(keyed, key).select(key)
    return keyed.join(repeated, key, "left_anti").select(*df.columns).unionByName(null_keys)


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """SQL ``col NOT IN (values)`` over a literal list: NULLs are dropped as well."""
    return df.filter(~F.col(col).isin(*list(values)))


def exclude_keys(df: DataFrame, key: str, bad: DataFrame, bad_key: str | None = None) -> DataFrame:
    """SQL ``key NOT IN (SELECT bad_key FROM bad)`` with its NULL rules, for a list of any size.

    One NULL in ``bad`` empties the result; a NULL ``key`` survives only when ``bad`` is
    empty. The two guards are scalar subqueries (no driver round trip) and the list itself
    is applied with an anti join, so it is never required to fit in memory.
    """
    bad_key = bad_key or key
    keys = bad.select(F.col(bad_key).alias("__bad"))
    n_bad = keys.select(F.count(F.lit(1))).scalar()
    n_null = keys.select(F.count_if(F.col("__bad").isNull())).scalar()
    kept = df.join(keys.filter(F.col("__bad").isNotNull()), F.col(key) == F.col("__bad"), "left_anti")
    return kept.filter((n_null == 0) & (F.col(key).isNotNull() | (n_bad == 0)))


def keep_known_keys(df: DataFrame, dim: DataFrame, on: str | list[str]) -> DataFrame:
    return df.join(dim, on, "left_semi")


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add typed NULL columns for absent fields; existing columns are left alone."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set several columns on rows meeting ``condition``; every right-hand side sees old values."""
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()})


def join_on_values(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, inner or left, in which NULL is a value of its own; the columns are those of ``left`` and the rest of ``right``."""
    right = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__right_{k}")) for k in keys])
    return left.join(right, same, how).drop(*[f"__right_{k}" for k in keys])


def merge_by_priority(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """One row per non-NULL ``key`` found in any of ``tables``, whose keys are unique; earlier tables win.

    ``source`` names the first table that holds the key. Every other column takes the first
    non-NULL value among the tables that have it, in their order.
    """
    merged, columns = None, {}
    for name, table in tables.items():
        own = {c: f"{name}.{c}" for c in table.columns if c != key}
        for column, renamed in own.items():
            columns.setdefault(column, []).append(F.col(f"`{renamed}`"))
        rows = table.filter(F.col(key).isNotNull()).withColumnsRenamed(own).withColumn(f"{name}.", F.lit(name))
        merged = rows if merged is None else merged.join(rows, key, "full")
    source = F.coalesce(*[F.col(f"`{name}.`") for name in tables])
    return merged.select(key, source.alias("source"), *[F.coalesce(*values).alias(column) for column, values in columns.items()])


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: str,
    assignments: Mapping[str, str],
    only_if: Column | None = None,
) -> DataFrame:
    """``UPDATE target SET col = source.col FROM source WHERE target.on = source.on``.

    Matched rows take the source values (a matched NULL overwrites); unmatched rows keep
    theirs. ``only_if`` restricts the update to target rows meeting it. More than one
    source row per key makes the update ambiguous and raises when the result is computed.
    """
    src_cols = {f"__src_{t}": F.col(s) for t, s in assignments.items()}
    src = source.select(F.col(on).alias("__src_key"), F.lit(True).alias("__matched"), *[c.alias(n) for n, c in src_cols.items()])
    dup = src.groupBy("__src_key").agg(F.count(F.lit(1)).alias("__n"))
    src = src.join(dup, "__src_key").withColumn(
        "__matched",
        F.when(F.col("__n") > 1, F.raise_error(F.lit(f"ambiguous update: several source rows per {on}"))).otherwise(F.col("__matched")),
    )
    joined = target.join(src, F.col(on) == F.col("__src_key"), "left")
    cond = F.coalesce(F.col("__matched"), F.lit(False))
    if only_if is not None:
        cond = cond & only_if
    out = joined.withColumns({t: F.when(cond, F.col(f"__src_{t}")).otherwise(F.col(t)) for t in assignments})
    return out.select(*target.columns)
