"""Deterministic partitioning that makes MLlib's seeded algorithms reproducible."""

import math

from pyspark.sql import DataFrame

from repeatbuyer.session import materialise

MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 250_000


def repartition_deterministically(customers: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort customers so that the layout depends only on their IDs.

    Random forests and k-means use one random generator per partition, so a seed reproduces a model
    across clusters only if every partition holds the same rows in the same order.
    """
    n_partitions = MIN_PARTITIONS + math.floor(row_count / ROWS_PER_PARTITION)
    return materialise(
        customers.repartition(n_partitions, "customer_id").sortWithinPartitions(
            "customer_id"
        )
    )
