"""Data quality and profiling reports for the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    when,
)

from repeatbuyer.functions.lines import cleaning_steps, is_clean, quality_status
from repeatbuyer.functions.money import line_revenue, percent, round_half_up
from repeatbuyer.operators.frames import global_window
from repeatbuyer.session import materialise


def quality_summary(lines: DataFrame) -> DataFrame:
    """Count lines per quality status, most frequent first, with percentages to one decimal."""
    pct = percent("n", F.sum("n").over(global_window()))
    return (
        lines.groupBy(quality_status().alias("status"))
        .agg(count("*").alias("n"))
        .withColumn("pct", round_half_up(pct, places=1))
        .orderBy(desc("n"), "status")
    )


def date_range(lines: DataFrame) -> DataFrame:
    """Return the first and last invoice date of lines with a customer id, clean or not."""
    return lines.filter("customer_id IS NOT NULL").agg(
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def top_countries(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top countries by number of lines with a customer id, clean or not."""
    sort_order = [desc("n"), asc_nulls_last("country")]
    rank = row_number().over(global_window().orderBy(*sort_order)).cast("bigint")
    return (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("country")
        .agg(count("*").alias("n"))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(rank.alias("country_rank"), "country", "n")
    )


def dataset_funnel(lines: DataFrame) -> DataFrame:
    """Count the lines left after each cleaning rule, and the customers and invoices that remain."""
    clean = is_clean()
    return lines.agg(
        count("*").alias("total_lines"),
        *(
            count_if(condition).alias(name)
            for name, condition in cleaning_steps().items()
        ),
        percent(count_if(clean), count("*")).alias("clean_pct"),
        count_distinct(when(clean, col("customer_id"))).alias("customers"),
        count_distinct(when(clean, col("invoice_no"))).alias("invoices"),
    )


def country_share(lines: DataFrame) -> DataFrame:
    """Aggregate clean lines, customers and revenue by country, with line and revenue percentages."""
    countries = materialise(
        lines.filter(is_clean())
        .groupBy("country")
        .agg(
            count("*").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )
    return countries.select(
        "country",
        "line_count",
        percent("line_count", countries.agg(F.sum("line_count")).scalar()).alias(
            "line_pct"
        ),
        "customers",
        "revenue",
        percent("revenue", countries.agg(F.sum("revenue")).scalar()).alias(
            "revenue_pct"
        ),
    )
