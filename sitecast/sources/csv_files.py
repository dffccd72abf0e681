"""Incident logs delivered as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sitecast.config import NA_TOKENS
from sitecast.functions.text import null_na_tokens
from sitecast.operators.events import normalize_columns


def read_incident_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, na_tokens: tuple[str, ...] = NA_TOKENS
) -> DataFrame:
    """Read CSV files with a header into raw event rows.

    Values stay text unless a schema is given (so '1' and '1.0' remain distinct
    and every column can be filled), fields equal to an NA token become null,
    and column names are normalised (trimmed, lower-cased, spaces to '_').
    The files are split and parsed in parallel by Spark's CSV source.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = normalize_columns(reader.csv(path))
    cols = [
        null_na_tokens(F.col(f"`{f.name}`"), na_tokens).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)
