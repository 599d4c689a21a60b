"""Read corpus tables with a consistent schema, regardless of which tool wrote them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# No filter depends on these columns, so they may be missing.
OPTIONAL_COLUMNS = ("lang", "source", "n_chars", "quality", "url")
# Benchmarks may use string item ids instead of numeric ones.
ALTERNATE_TYPES = {"item_id": "string"}


def scan_corpus(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    keep_other_columns: bool = False,
) -> DataFrame:
    """Read the corpus table `<table_name>.parquet` from `data_dir`.

    Columns with mismatched types are cast to the declared type. A missing column is filled with
    nulls if it is in `OPTIONAL_COLUMNS` and raises `ValueError` otherwise.
    """
    expected_schema = StructType.fromDDL(CORPUS_SCHEMAS[table_name])
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    for field in expected_schema:
        if field.name not in actual_types:
            if field.name not in OPTIONAL_COLUMNS:
                raise ValueError(f"The table {table_name} has no column {field.name}")
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
        elif actual_types[field.name] not in (
            field.dataType.simpleString(),
            ALTERNATE_TYPES.get(field.name),
        ):
            df = df.withColumn(field.name, F.col(field.name).cast(field.dataType))
    return df if keep_other_columns else df.select(expected_schema.names)
