"""Build small DataFrames from literal values."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from one or more literal rows, like SQL's ``VALUES``.

    ``schema`` maps column names to Spark types. The values are embedded in the query plan, so
    unlike ``createDataFrame`` this does not start a Python worker.
    """

    def to_struct(row: Sequence[Any]) -> Column:
        fields = zip(schema, row, strict=True)
        return F.struct(
            *(F.lit(value).cast(schema[name]).alias(name) for name, value in fields)
        )

    return spark.tvf.inline(F.array(*map(to_struct, rows)))
