"""The company list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake import schemas
from scoutlake.functions.text import digits_key, empty_to_null

TEXT_COLUMNS = ("org_uuid", "name", "cb_url", "homepage_url", "short_description", "category_list",
                "category_groups_list", "created_date", "founded_date", "description")


def typed_companies(companies: DataFrame) -> DataFrame:
    """Company lines with the key as a 64-bit integer (``rcid_value``, null
    unless the trimmed key is all ASCII digits) and empty fields as null.
    Other text, white space and Unicode included, is unchanged."""
    return companies.select(
        "seq", digits_key("rcid").alias("rcid_value"), *[empty_to_null(c).alias(c) for c in TEXT_COLUMNS]
    )


def read_companies_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A header CSV of the company list, every field read as text with an
    explicit schema (quoted commas and quotes allowed).  Line order becomes
    ``seq``: file, then position in the file.

    ``multi_line`` allows line breaks inside quoted values, which Spark can only
    read one whole file per task; for lists whose values hold no line breaks,
    ``multi_line=False`` lets Spark split large files across tasks."""
    from scoutlake.sources.logs import CSV_OPTIONS, in_file_order

    fields = [f for f in schemas.COMPANIES.fields if f.name != "seq"]
    raw = (spark.read.schema(schemas.StructType(fields)).options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
           .csv(path)
           .select("*", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("_mid")))
    return in_file_order(raw).select("seq", *[f.name for f in fields])
