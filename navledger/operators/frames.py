"""Schema-agnostic DataFrame operators."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def profile_completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with the total ``row_count`` and its ``non_null`` count."""
    non_null_counts = [count(column).alias(column) for column in df.columns]
    counts = df.agg(count("*").alias("row_count"), *non_null_counts)
    return counts.unpivot("row_count", df.columns, "column_name", "non_null").select(
        lit(table_name).alias("table_name"), "column_name", "row_count", "non_null"
    )
