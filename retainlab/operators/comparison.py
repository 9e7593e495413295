"""Column-by-column comparison of two tables with a common key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _differs(a: Column, b: Column, kinds: tuple[T.DataType, T.DataType], tolerance: float) -> Column:
    """Numbers may differ by a share of the larger one; text ignores case and outer spaces; two NULLs are equal."""
    if all(isinstance(k, T.NumericType) for k in kinds):
        a, b = a.cast("double"), b.cast("double")
        near = a.eqNullSafe(b) | (F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)))
        return ~F.coalesce(near, F.lit(False))
    if any(isinstance(k, T.StringType) for k in kinds):
        a, b = (F.lower(F.trim(x.cast("string"))) for x in (a, b))
    return ~a.eqNullSafe(b)


def column_differences(first: DataFrame, second: DataFrame, key: str, tolerance: float = 1e-6) -> DataFrame:
    """One row per column of either table, from one join and one aggregate.

    ``n_matched`` counts the keys in both tables.  ``n_different`` counts those
    whose values differ, ``n_null_one_side`` those with a NULL in one table only,
    ``max_abs_diff`` is the largest difference of two numbers.  For the key,
    ``n_different`` counts the rows without a partner; for a column that one
    table lacks, all three are NULL.  The key must be unique in both tables.
    """
    kinds = [{f.name: f.dataType for f in t.schema.fields} for t in (first, second)]
    names = [*kinds[0], *(c for c in kinds[1] if c not in kinds[0])]
    sides = [t.select(F.col(key), F.struct(*t.columns).alias(side)) for t, side in ((first, "a"), (second, "b"))]
    rows = sides[0].join(sides[1], key, "full")
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    sums, results = [F.count_if(both).alias("matched")], []
    for i, name in enumerate(names):
        shared = name in kinds[0] and name in kinds[1]
        if shared:
            a, b = F.col("a")[name], F.col("b")[name]
            numbers = all(isinstance(k[name], T.NumericType) for k in kinds)
            sums += [F.count_if(~both if name == key else both & _differs(a, b, (kinds[0][name], kinds[1][name]), tolerance)).alias(f"d{i}"),
                     F.count_if(both & (a.isNull() != b.isNull())).alias(f"n{i}"),
                     F.max(F.abs(a.cast("double") - b.cast("double")) if numbers else F.lit(None).cast("double")).alias(f"m{i}")]
        value = lambda prefix, kind: (F.col(f"{prefix}{i}") if shared else F.lit(None)).cast(kind)
        results.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(name in kinds[0]).alias("in_first"), F.lit(name in kinds[1]).alias("in_second"),
            F.col("matched").alias("n_matched"), value("d", "long").alias("n_different"), value("n", "long").alias("n_null_one_side"),
            value("m", "double").alias("max_abs_diff")))
    return rows.agg(*sums).select(F.inline(F.array(*results)))
