"""CSV extracts for dashboard tools: directories of UTF-8 files, each with a header row.

Nulls are written as empty fields and empty strings are quoted, so tables round-trip losslessly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from repeatbuyer.sources.folders import Folder, escape_glob

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Without a custom nullValue, the reader also parses quoted empty strings as null. The sentinel
# uses Unicode noncharacters, which do not occur in real text.
_NULL_SENTINEL = chr(0xFFFE) + chr(0xFFFF)


def write_extract(df: DataFrame, path: str) -> None:
    """Overwrite the extract at ``path`` without exposing partial output."""
    Folder(df.sparkSession, path).publish(df.write.options(**_CSV_OPTIONS).csv)


def read_extract(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an extract using ``schema`` if given, or as string columns named by the header."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST"
    )
    return reader.csv(escape_glob(path), schema)
