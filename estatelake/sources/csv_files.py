"""Append-only CSV exports that preserve commas, quotes, whitespace and line breaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def append_csv(df: DataFrame, path: str) -> None:
    """Append `df` to the CSV export at `path`. Each output file starts with a header row."""
    df.write.mode("append").options(**DIALECT).csv(path, header=True)


def scan_csv(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read a CSV export and drop all header rows, including any in the middle of a file."""
    schema = StructType.fromDDL(schema_ddl)
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.options(**DIALECT).csv(
        path, schema=string_schema, multiLine=True
    )
    records = raw_df.filter(F.array(*schema.names) != F.lit(schema.names))
    return records.select(*(F.col(field.name).cast(field.dataType) for field in schema))
