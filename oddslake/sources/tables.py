"""Binding raw inputs by column name with fixed types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def select_typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Pick the schema's columns by name and give them its types.

    Text input (CSV read without inference) is converted with ``try_cast``;
    a value that does not convert becomes null, which the validators then
    reject.  Typed input passes through unchanged.
    """
    cols = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(df.schema[field.name].dataType, StringType) and not isinstance(field.dataType, StringType):
            col = col.try_cast(field.dataType)
        else:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(cols)


def read_csv_text(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read a CSV file with a header, every column as text.

    No schema is given because an explicit schema binds by position, not by
    header; no inference pass is run.  ``multiline`` allows quoted fields to
    hold line breaks, at the cost of not splitting a file across tasks.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
