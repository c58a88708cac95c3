"""Join helpers that check a DataFrame's size before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    lit,
    map_entries,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_THRESHOLD_BYTES = 64 * 1024**2

_FIELD_BYTES = 16


def broadcast_if_small(
    side: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is at most ``max_bytes``.

    A larger DataFrame is returned unchanged and falls back to a shuffle join, where adaptive query
    execution splits skewed partitions. Estimating the size triggers an action, so pass a stored or
    materialised DataFrame.
    """
    row_bytes = sum(
        _estimate_bytes(side[field.name], field.dataType) for field in side.schema
    )
    total_bytes = side.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return broadcast(side) if total_bytes <= max_bytes else side


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``df`` whose keys are in ``keys_df``, a stored or materialised DataFrame."""
    return df.join(
        broadcast_if_small(keys_df.select(*join_keys)), list(join_keys), "left_semi"
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes, including nested data."""
    if isinstance(dtype, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(dtype, StructType):
        data_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        zero = lit(0).cast("bigint")
        data_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
    elif isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        data_bytes = _estimate_bytes(map_entries(value), ArrayType(entry_type))
    else:
        data_bytes = lit(0)
    return zeroifnull(data_bytes).cast("bigint") + _FIELD_BYTES
