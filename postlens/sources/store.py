"""Writing job outputs as Parquet tables under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlens.session import new_output_dir


def write_table(df: DataFrame, kind: str, path: str | None = None) -> DataFrame:
    """Write ``df`` in full to ``path`` (a new location by default) and read it back.

    The file committer makes the table visible only when every task has
    finished, so readers never see a half-written table, and reading back
    cuts the lineage of what follows.
    """
    spark = df.sparkSession
    target = path or new_output_dir(spark, kind)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def save_report(df: DataFrame, kind: str, run_time) -> str:
    """Save a small report as one JSON document per row, stamped with the run time.

    Returns the new location under the work folder.
    """
    from pyspark.sql import functions as F
    spark = df.sparkSession
    target = new_output_dir(spark, kind)
    df.withColumn("run_time", F.lit(run_time.isoformat())).coalesce(1).write.json(target)
    return target
