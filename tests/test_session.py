"""The package reaches the Python workers through the session, not the working directory."""

from pyspark.sql import functions as F

from retainlab.session import ship_library


def test_ship_library_registers_archive_once(spark):
    ship_library(spark)
    ship_library(spark)
    includes = [p for p in spark.sparkContext._python_includes if p.endswith("retainlab.zip")]
    assert len(includes) == 1

    def module_file(batches):
        import retainlab.functions.columns as cols
        import pandas as pd
        for pdf in batches:
            yield pd.DataFrame({"ok": [cols.__name__ == "retainlab.functions.columns"] * len(pdf)})

    rows = spark.range(10).select(F.col("id")).mapInPandas(module_file, "ok boolean").collect()
    assert len(rows) == 10 and all(r.ok for r in rows)
