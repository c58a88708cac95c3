"""Parse raw string exports into typed staging rows and filter them to clean purchases."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from repeatbuyer.functions import parsing
from repeatbuyer.functions.lines import is_clean
from repeatbuyer.functions.money import line_revenue
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.schemas import SOURCE_COLUMNS, STAGING_COLUMNS

# Columns whose values can fail to parse.
PARSED_COLUMNS = ("quantity", "invoice_date", "unit_price")


def normalise(
    export: DataFrame,
    settings: Settings = DEFAULTS,
    observation: Observation | None = None,
) -> DataFrame:
    """Rename and cast the eight string columns of an export to the staging schema.

    Missing and unparseable values become null. No row is dropped, and other columns pass through.
    ``observation`` holds the parse failure count per column once the result has been written.
    """
    normalised = _normalise_nulls(export)
    parsed_cols = _parse_columns(settings)
    if observation is None:
        return normalised.withColumns(parsed_cols)
    raw_cols = {f"_{name}": col(name) for name in parsed_cols}
    error_counts = (
        expr(f"count(_{name}) - count({name}) AS {name}") for name in parsed_cols
    )
    return (
        normalised.withColumns(raw_cols | parsed_cols)
        .observe(observation, *error_counts)
        .drop(*raw_cols)
    )


def with_unparseable_fields(
    export: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply staging column names and record the values that ``normalise`` would fail to parse.

    The added ``unreadable`` array holds the ``column_name`` and ``raw_value`` of each.
    """
    parsed_cols = _parse_columns(settings)
    fields = (
        struct(
            lit(name).alias("column_name"),
            when(parsed_cols[name].isNull(), col(name)).alias("raw_value"),
        )
        for name in PARSED_COLUMNS
    )
    unparseable = F.filter(array(*fields), lambda field: field.raw_value.isNotNull())
    return _normalise_nulls(export).withColumn("unreadable", unparseable)


def coercion_audit(export: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the values per column that are missing, unparseable or altered by ``normalise``.

    A value is altered if it is a quantity whose fractional part is truncated or a customer id that
    is trimmed.
    """
    parsed_cols = _parse_columns(settings)
    altered_conditions = {
        "quantity": parsing.has_fraction(col("quantity"))
        & parsed_cols["quantity"].isNotNull(),
        "customer_id": parsed_cols["customer_id"] != col("customer_id"),
    }

    def audit_column(name: str) -> Column:
        raw_col = col(name)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("total_values"),
            count_if(raw_col.isNull()).alias("missing_values"),
            (count(raw_col) - count(parsed_cols.get(name, raw_col))).alias(
                "unreadable_values"
            ),
            count_if(altered_conditions.get(name, lit(False))).alias("altered_values"),
        )

    intact_count = expr(
        "total_values - missing_values - unreadable_values - altered_values"
    )
    return (
        _normalise_nulls(export)
        .agg(array(*map(audit_column, STAGING_COLUMNS)).alias("tallies"))
        .select(inline("tallies"))
        .withColumn("intact_values", intact_count)
    )


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Filter to valid purchases by known customers and add each line's revenue."""
    return lines.filter(is_clean()).select(
        *STAGING_COLUMNS, line_revenue().alias("revenue")
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Aggregate orders by customer and invoice number, as customers can share an invoice number."""
    return (
        lines.filter(is_clean())
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.min("invoice_date").alias("order_date"),
            count("*").alias("line_count"),
            count_distinct("stock_code").alias("products"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("order_value"),
        )
    )


def _normalise_nulls(export: DataFrame) -> DataFrame:
    """Apply staging column names and replace missing-value markers with null, without casting."""
    column_mapping = {header.lower(): name for header, name in SOURCE_COLUMNS.items()}
    renamed = export.toDF(
        *(column_mapping.get(column.lower(), column) for column in export.columns)
    )
    return renamed.withColumns({n: parsing.null_if_marker(n) for n in STAGING_COLUMNS})


def _parse_columns(settings: Settings) -> dict[str, Column]:
    return {
        "quantity": parsing.parse_integer(col("quantity")),
        "invoice_date": parsing.parse_timestamp(
            col("invoice_date"), settings.date_formats
        ),
        "unit_price": parsing.parse_double(col("unit_price")),
        "customer_id": parsing.strip_whitespace(col("customer_id")),
    }
