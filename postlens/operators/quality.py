"""Data-quality checks.  A check returns its violations; no rows means it passed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.times import utc_timestamp

VIOLATION_KEY = ("message_id", "channel_name")


def check_not_null(objects: Mapping[str, DataFrame], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per (object, column) holding nulls: the number of null rows.

    Each object is scanned once: all its columns are counted in one aggregate.
    """
    by_object: dict[str, list[str]] = {}
    for obj, col in pairs:
        by_object.setdefault(obj, []).append(col)
    parts = []
    for obj, cols in by_object.items():
        counts = objects[obj].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])).alias("s"))
        parts.append(stacked.select(F.lit(obj).alias("object_name"), "s.column_name", "s.failures"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def repeated_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null value combinations occurring in more than one row, with their counts."""
    cols = list(columns)
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    value = (F.col(cols[0]).cast("string") if len(cols) == 1
             else F.to_json(F.struct(*[F.col(c) for c in cols])))
    return (df.filter(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") > 1).select(value.alias("value"), "occurrences"))


def check_unique(objects: Mapping[str, DataFrame], targets: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Repeating values of each declared unique target."""
    parts = [repeated_values(objects[obj], cols).select(
        F.lit(obj).alias("object_name"), F.lit(",".join(cols)).alias("column_name"), "value", "occurrences")
        for obj, cols in targets]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def orphan_values(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-null child values absent from the parent, with their row counts."""
    counted = (child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("v"))
                    .agg(F.count(F.lit(1)).alias("orphans")))
    keys = parent.select(F.col(field).alias("v")).distinct()
    return counted.join(keys, "v", "left_anti").select(F.col("v").cast("string").alias("value"), "orphans")


def check_relationships(objects: Mapping[str, DataFrame],
                        relations: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Child keys with no parent in each declared relationship."""
    parts = [orphan_values(objects[c], col, objects[p], field).select(
        F.lit(c).alias("object_name"), F.lit(col).alias("column_name"), "value", "orphans")
        for c, col, p, field in relations]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def check_no_future_messages(stg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Staged posts dated strictly after ``as_of``."""
    return stg.filter(F.col("message_date") > utc_timestamp(as_of)).select(
        "message_id", "channel_name", "message_date")


def check_no_negative_views(stg: DataFrame) -> DataFrame:
    """Staged posts with negative views (forwards are not checked)."""
    return stg.filter(F.col("views") < 0).select("message_id", "channel_name", "views")


def quality_report(objects: Mapping[str, DataFrame], not_null: Sequence[tuple[str, str]],
                   unique: Sequence[tuple[str, Sequence[str]]],
                   relations: Sequence[tuple[str, str, str, str]], as_of: dt.datetime,
                   staging: str = "stg_messages") -> DataFrame:
    """Every check with its failure count (0 when passed) as one small DataFrame.

    not_null counts null rows, unique counts repeating values, relationships
    count distinct orphan values, the two row checks count offending rows.
    """
    nn = check_not_null(objects, not_null).select(F.lit("not_null").alias("check_type"), "*")
    uq_parts = []
    for obj, cols in unique:
        n = repeated_values(objects[obj], cols).agg(F.count(F.lit(1)).alias("failures"))
        uq_parts.append(n.select(F.lit("unique").alias("check_type"), F.lit(obj).alias("object_name"),
                                 F.lit(",".join(cols)).alias("column_name"), "failures"))
    rel_parts = []
    for c, col, p, field in relations:
        n = orphan_values(objects[c], col, objects[p], field).agg(F.count(F.lit(1)).alias("failures"))
        rel_parts.append(n.select(F.lit("relationships").alias("check_type"), F.lit(c).alias("object_name"),
                                  F.lit(col).alias("column_name"), "failures"))
    stg = objects[staging]
    future = check_no_future_messages(stg, as_of).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("no_future_messages").alias("check_type"), F.lit(staging).alias("object_name"),
        F.lit("message_date").alias("column_name"), "failures")
    negative = check_no_negative_views(stg).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("no_negative_views").alias("check_type"), F.lit(staging).alias("object_name"),
        F.lit("views").alias("column_name"), "failures")
    result = nn
    for part in uq_parts + rel_parts + [future, negative]:
        result = result.unionByName(part)
    return result.withColumn("passed", F.col("failures") == 0)


class QualityGateError(RuntimeError):
    """Raised when a build's quality report has failing checks."""


def enforce(report_rows) -> None:
    """Raise ``QualityGateError`` naming the failing checks of collected report rows."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['check_type']}:{r['object_name']}.{r['column_name']}={r['failures']}"
                          for r in failed)
        raise QualityGateError(f"{len(failed)} quality checks failed: {names}")
