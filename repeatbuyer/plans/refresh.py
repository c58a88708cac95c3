"""End-to-end pipeline from source CSV files to dashboard extracts."""

import logging

from pyspark.sql import DataFrame

from repeatbuyer.plans.export import export_dashboard
from repeatbuyer.plans.load import STAGING_TABLE, load_transactions
from repeatbuyer.plans.marts import SEGMENTS_TABLE, UPLIFT_TABLE, build_marts
from repeatbuyer.plans.training import (
    MODELS_TABLE,
    PREDICTIONS_TABLE,
    SPLIT_TABLE,
    train_churn_model,
)
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.tables import Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "build", "train", "export")


def full_refresh(
    source_path: str,
    warehouse: Warehouse,
    export_dir: str,
    settings: Settings = DEFAULTS,
    start_at: str = STAGES[0],
) -> DataFrame:
    """Run the pipeline from stage ``start_at`` and return the ``build_customer_overview`` result.

    Stages exchange data only through atomically written tables, so rerunning from the failed stage
    or any earlier one produces the same outputs.
    """
    if start_at not in STAGES:
        raise ValueError(
            f"Unknown stage {start_at!r}; the stages are {', '.join(STAGES)}"
        )
    stage_runners = {
        "load": lambda: load_transactions(source_path, warehouse, settings),
        "build": lambda: build_marts(
            warehouse.path(STAGING_TABLE), warehouse, settings
        ),
        "train": lambda: train_churn_model(
            warehouse.read(SEGMENTS_TABLE),
            warehouse.path(MODELS_TABLE),
            warehouse,
            settings,
        ),
        "export": lambda: export_dashboard(warehouse, export_dir),
    }
    for stage in STAGES[STAGES.index(start_at) :]:
        log.info("Stage %s", stage)
        stage_runners[stage]()
    return build_customer_overview(warehouse)


def build_customer_overview(warehouse: Warehouse) -> DataFrame:
    """Join the stored segment, campaign response and churn score into one row per customer."""
    segments = warehouse.read(SEGMENTS_TABLE).select(
        "customer_id",
        "segment",
        "recency_days",
        "frequency",
        "monetary",
        "rfm_score",
        "is_churned",
    )
    columns_by_table = {
        UPLIFT_TABLE: ["campaign_response", "revenue_uplift"],
        SPLIT_TABLE: ["split"],
        PREDICTIONS_TABLE: ["churn_probability"],
    }
    overview = segments
    for table, columns in columns_by_table.items():
        enrichment_df = warehouse.read(table).select("customer_id", *columns)
        overview = overview.join(enrichment_df, "customer_id", "left")
    return overview
