"""Reading the raw retention tables.

Each table is one Parquet dataset under a data folder.  Scans use the declared
schema and select only the columns a job needs, so Parquet pruning and filter
pushdown reach the files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from retainlab.sources.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def scan_parquet(spark: SparkSession, path: str, schema=None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet dataset, optionally with a declared schema and a column subset."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """One raw table by name, read with its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), RAW_TABLES[name], columns)


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def stream_table(spark: SparkSession, schema: T.StructType, landing_dir: str, name_glob: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Files and folders of Parquet files in ``landing_dir`` whose names match ``name_glob``, as a stream.

    Files that arrive in a matching folder later belong to the stream too.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # In braces even a plain name is a pattern; Spark takes a plain path for a folder, which fails for a single file.
    return reader.parquet(f"{landing_dir.rstrip('/')}/{{{name_glob}}}")
