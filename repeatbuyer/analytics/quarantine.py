"""Trace unparseable dates and numbers back to their source files and records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline_outer,
    lit,
    map_from_arrays,
)

from repeatbuyer.analytics.staging import PARSED_COLUMNS, with_unparseable_fields
from repeatbuyer.session import materialise
from repeatbuyer.settings import DEFAULTS, Settings


def find_unparseable_fields(
    raw_records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per field of ``InvoiceFiles.located`` that has a value but is staged as null.

    ``record_number`` is the 1-based position among the file's data records, and
    ``unreadable_share`` is the fraction of them that fail to parse in the same column. Records only
    carry their position within a file split, so offsets come from a running sum of split sizes.
    Valid records are dropped except for the last of each split, which gives its size, so no task
    has to process a whole file.
    """
    validated = with_unparseable_fields(raw_records, settings)
    # The generator blocks filter pushdown, which would otherwise evaluate the parsing twice.
    fields = materialise(
        validated.select(
            "file_name",
            "piece",
            "place",
            "ends_piece",
            "invoice_no",
            inline_outer("unreadable"),
        ).filter("ends_piece OR column_name IS NOT NULL")
    )
    error_counts = (
        count_if(col("column_name") == name).alias(name) for name in PARSED_COLUMNS
    )
    split_counts = fields.groupBy("file_name", "piece").agg(
        F.max("place").alias("records"), *error_counts
    )

    file_window = Window.partitionBy("file_name")
    error_rates = (
        F.sum(name).over(file_window) / F.sum("records").over(file_window)
        for name in PARSED_COLUMNS
    )
    split_stats = split_counts.select(
        "file_name",
        "piece",
        (F.sum("records").over(file_window.orderBy("piece")) - col("records")).alias(
            "records_before"
        ),
        map_from_arrays(lit(list(PARSED_COLUMNS)), array(*error_rates)).alias("shares"),
    )
    return (
        fields.filter("column_name IS NOT NULL")
        .join(split_stats, ["file_name", "piece"])
        .selectExpr(
            "file_name",
            "records_before + place AS record_number",
            "column_name",
            "raw_value",
            "invoice_no",
            "shares[column_name] AS unreadable_share",
        )
    )
