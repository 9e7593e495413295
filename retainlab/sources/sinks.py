"""Writing result tables and reading them back with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a headed CSV folder.

    ``single_file`` coalesces to one part file; use it only for small summary
    tables, since it funnels every row through one task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no type inference)."""
    return spark.read.option("header", True).schema(schema).csv(path)


def same_multiset(a: DataFrame, b: DataFrame, text_null_as_empty: bool = False) -> DataFrame:
    """One row, one boolean ``equal``: the two tables hold the same rows with the same counts.

    Rows are tagged +1 and -1 and summed per distinct row in a distributed
    aggregate.  With ``text_null_as_empty`` NULL and empty text compare equal,
    as they do after a CSV round trip.
    """
    def norm(df: DataFrame) -> DataFrame:
        if not text_null_as_empty:
            return df
        return df.withColumns({f.name: F.coalesce(F.col(f.name), F.lit(""))
                               for f in df.schema.fields if isinstance(f.dataType, T.StringType)})

    cols = a.columns
    tagged = norm(a).select(*cols, F.lit(1).alias("_t")).unionByName(norm(b.select(*cols)).select(*cols, F.lit(-1).alias("_t")))
    diff = tagged.groupBy(*cols).agg(F.sum("_t").alias("_d"))
    return diff.agg(F.count(F.when(F.col("_d") != 0, 1)).alias("_bad")).select((F.col("_bad") == 0).alias("equal"))


def results_roundtrip(df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as Parquet and as headed CSV, read both back with its schema, compare.

    Returns one row per format: rows written, rows read and whether the rows
    read back equal the rows written as a multiset.
    """
    spark = df.sparkSession
    schema = df.schema
    pq, csv = os.path.join(out_dir, "parquet"), os.path.join(out_dir, "csv")
    write_parquet(df, pq)
    write_csv(df, csv)
    written_pq = spark.read.schema(schema).parquet(pq)
    back_csv = read_csv(spark, csv, schema)
    parts = []
    for fmt, back, loose in (("parquet", written_pq, False), ("csv", back_csv, True)):
        counts = df.agg(F.count(F.lit(1)).alias("rows_written")).crossJoin(  # single-row aggregates
            back.agg(F.count(F.lit(1)).alias("rows_read")))
        parts.append(counts.crossJoin(same_multiset(df, back, loose)).select(
            F.lit(fmt).alias("format"), "rows_written", "rows_read", "equal"))
    return parts[0].unionByName(parts[1])
