"""Data-quality checks that return a report instead of raising.

Each check is a DataFrame of observed values and a ``passed`` column, so it
runs on any table at any size, can be written next to the data it checks and
can be monitored over time.  Counting checks are single aggregations; no
table is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from ..operators.reshape import union_all


def row_count_report(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table: its name and row count, in a single job."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count")
              for n, df in tables.items()]
    return union_all(frames)


def check_non_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each table has rows."""
    return row_count_report(tables).withColumn("passed", F.col("row_count") > 0)


def type_name(schema: StructType, column: str) -> str | None:
    for f in schema.fields:
        if f.name == column:
            return f.dataType.simpleString()
    return None


def check_schema(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    expected: Mapping[str, Sequence[tuple[str, str]]],
    absent: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Compare each table's column types with the expected ones; no data is scanned.

    ``absent`` lists columns that must not exist (expected type ``absent``).
    """
    rows = []
    for name, cols in expected.items():
        schema = tables[name].schema
        for col, typ in cols:
            actual = type_name(schema, col)
            rows.append((name, col, typ, actual, actual == typ))
        for col in (absent or {}).get(name, ()):
            actual = type_name(schema, col)
            rows.append((name, col, "absent", actual, actual is None))
    ddl = "table_name string, column_name string, expected_type string, actual_type string, passed boolean"
    return spark.createDataFrame(rows, ddl)


def check_not_null(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """NULL (or NaN) count per required column, from one aggregation."""
    def missing(c):
        cond = F.col(c).isNull()
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).alias(c)

    counts = df.agg(*[missing(c) for c in cols])
    long = counts.unpivot([], list(cols), "column_name", "null_count")
    return long.select(F.lit(table).alias("table_name"), "column_name", "null_count",
                       (F.col("null_count") == 0).alias("passed"))


def check_unique_key(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Row count against distinct key count (NULL is one key value) and keys held by several rows."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    summary = per_key.agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
    )
    return summary.select(
        F.lit(table).alias("table_name"),
        F.array(*[F.lit(k) for k in keys]).alias("key_columns"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        "distinct_keys",
        "duplicate_keys",
        (F.coalesce(F.col("row_count"), F.lit(0)) == F.col("distinct_keys")).alias("passed"),
    )


def check_reconciliation(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Cleaning kept one row per key of ``before`` and nothing else.

    Per-key counts of both sides meet in a null-safe full outer join; one
    summary row comes out.
    """
    b = before.groupBy(key).agg(F.count(F.lit(1)).alias("_b"))
    a = after.groupBy(key).agg(F.count(F.lit(1)).alias("_a"))
    j = b.alias("b").join(a.alias("a"), F.col(f"b.{key}").eqNullSafe(F.col(f"a.{key}")), "full_outer")
    s = j.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.count("_b").alias("bronze_ids"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.count("_a").alias("silver_ids"),
        F.count_if(F.col("_b").isNotNull() & F.col("_a").isNull()).alias("missing_ids"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNull()).alias("extra_ids"),
        F.count_if(F.col("_a") > 1).alias("repeated_ids"),
    )
    passed = ((F.col("missing_ids") == 0) & (F.col("extra_ids") == 0) & (F.col("repeated_ids") == 0)
              & (F.col("silver_rows") == F.col("bronze_ids")) & (F.col("silver_rows") < F.col("bronze_rows")))
    return s.withColumn("passed", passed)


def check_min_distinct(df: DataFrame, col: str, minimum: int = 10, exact_columns: Sequence[str] | None = None) -> DataFrame:
    """At least ``minimum`` distinct values (NULL counting as one), plus an optional column-set check."""
    distinct = df.select(col).distinct().agg(F.count(F.lit(1)).alias("distinct_metrics"))
    exact = exact_columns is None or sorted(df.columns) == sorted(exact_columns)
    return distinct.select(
        "distinct_metrics",
        F.lit(minimum).cast("int").alias("minimum"),
        F.lit(exact).alias("exact_columns"),
        (F.col("distinct_metrics") >= minimum).alias("passed"),
    )


def distinct_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows and exact distinct values of ``cols``, NULL counting as a value."""
    per = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                   F.count(F.lit(1)).alias("distinct_keys"))


__all__ = [
    "check_min_distinct",
    "check_non_empty",
    "check_not_null",
    "check_reconciliation",
    "check_schema",
    "check_unique_key",
    "distinct_count",
    "row_count_report",
    "type_name",
]
