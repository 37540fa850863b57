"""Writing an intermediate result once, so that later steps and lost executors can reread it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakekit.session import scratch_dir

#: Texts go to Python workers in batches of about this many bytes: a batch is held several times on its way.
BATCH_BYTES = 8 << 20


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder as Parquet and read it back.

    The plan that follows starts from files that every executor can read, so a
    lost executor never forces the steps before it to run again.  From then on, the
    session hands rows to Python workers in batches of ``BATCH_BYTES``.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    path = f"{scratch_dir(spark, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
