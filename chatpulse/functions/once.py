"""Prevent an expensive expression from being evaluated multiple times per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, without inlining ``expr`` into downstream filters.

    Predicate pushdown through a projection inlines the expression at every reference. Generator
    output is not inlined, so the expression is wrapped in a single-row ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
