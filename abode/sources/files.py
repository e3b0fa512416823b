"""Parquet and CSV round trips of listing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# CSV dialect: RFC 4180 quoting with doubled quotes, nothing trimmed, UTF-8.
# A NULL is written as an unquoted empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}
CSV_WRITE = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
# On reading, the parser reports an unquoted empty field as ``nullValue`` and
# a quoted one as ``emptyValue``; Spark then turns fields equal to
# ``nullValue`` into NULL. A marker no field can hold keeps "" an empty string.
CSV_READ = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet (types, arrays and NULLs are kept). By default an
    existing path is an error, never replaced."""
    df.write.mode(mode).parquet(path)


def load_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by ``save_table``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def arrays_as_json(df: DataFrame) -> DataFrame:
    """Replace every array column by its JSON text (NULL stays NULL)."""
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder with a header row; arrays become JSON text."""
    arrays_as_json(df).write.mode(mode).options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def csv_schema(schema: T.StructType) -> T.StructType:
    """The schema a table has in CSV form: arrays become strings."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType, True)
        for f in schema.fields
    ])
