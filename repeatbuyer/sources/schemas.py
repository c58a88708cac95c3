"""Explicit schemas for the input tables. Schemas are never inferred from data."""

# Maps each source CSV header name to its staging column.
SOURCE_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
STAGING_COLUMNS = tuple(SOURCE_COLUMNS.values())

STAGING_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_date timestamp_ntz, unit_price double, customer_id string, country string"
)
INVOICE_LINES_SCHEMA = f"{STAGING_SCHEMA}, loaded_at timestamp_ntz"
RAW_LINES_SCHEMA = ", ".join(f"{name.lower()} string" for name in SOURCE_COLUMNS)
SOURCE_FILES_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary"
)
INVOICE_REVISIONS_SCHEMA = (
    "revision_id bigint, invoice_no string, revised_at timestamp_ntz, change_type string, "
    "invoice_date timestamp_ntz, customer_id string, country string, new_lines "
    "array<struct<stock_code string, description string, quantity bigint, unit_price double>>"
)
CAMPAIGNS_SCHEMA = (
    "campaign_id bigint, campaign_name string, "
    "pre_start date, pre_end date, post_start date, post_end date"
)
CAMPAIGN_ASSIGNMENTS_SCHEMA = (
    "campaign_id bigint, customer_id string, arm string, assigned_at timestamp_ntz"
)
SAVED_MODELS_SCHEMA = (
    "model_id bigint, saved_at timestamp_ntz, intercept double, "
    "terms array<struct<feature string, center double, spread double, coefficient double>>"
)

INPUT_SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
    "source_files": SOURCE_FILES_SCHEMA,
    "invoice_revisions": INVOICE_REVISIONS_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "campaign_assignments": CAMPAIGN_ASSIGNMENTS_SCHEMA,
    "saved_models": SAVED_MODELS_SCHEMA,
}
