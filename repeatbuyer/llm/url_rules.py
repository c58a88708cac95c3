"""Allow or block URLs against an arbitrarily large rule list, using a sort-merge range join.

With its labels reversed, a host and all its subdomains form one key interval, e.g. all keys with
the prefix ``com.example.``. These intervals are either nested or disjoint, so URLs and rules are
sorted together and a single sweep with a stack of open intervals finds the rules for each URL.

Keys are range-partitioned into balanced ranges, one per task, and each rule is replicated to every
range its interval overlaps. Salting lets a hot host span several ranges. Only the range boundaries
are broadcast.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnull,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
)

from repeatbuyer.llm.batches import limit_arrow_batch_size
from repeatbuyer.llm.columns import ascii_lower, let, text_or_empty, with_struct_fields
from repeatbuyer.session import SHUFFLE_PARTITIONS_KEY

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 40


def apply_url_rules(
    df: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``rule`` and resulting ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased;
    the path continues up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule (action, host, path) matches its host and all subdomains when its path is a prefix of the
    URL's path. Its name is its host plus its path, and the longest name wins. Ties go to the longer
    host, then to ``block``. If no rule matches, or the list is empty, ``rule`` is null and the
    verdict is ``default``. A null rule path is treated as empty; rules with no host or an unknown
    action are ignored. Duplicate rows are preserved, and empty input gives empty output.

    The input is shuffled once, so select only the columns needed downstream.
    """
    limit_arrow_batch_size(df.sparkSession)
    host, path = (
        regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, n) for n in (1, 2)
    )
    urls = with_struct_fields(
        df, struct(ascii_lower(host).alias("host"), path.alias("path"))
    )
    key = _host_key(col("host"))
    salt = F.hex(F.hash(text_or_empty(url_column), spark_partition_id()))
    probes = urls.select(
        key.alias("key"),
        "path",
        struct("*").alias("row"),
        concat(key, salt).alias("point"),
    )
    intervals = _rule_intervals(rules)

    bounds = _range_boundaries(probes.select("point").union(intervals.select("key")))
    end_key = regexp_replace("key", r"\.\z", "/")
    range_ids = sequence(
        _range_index(col("key"), bounds), _range_index(end_key, bounds)
    )
    merged = (
        probes.withColumn("range", _range_index(col("point"), bounds))
        .unionByName(
            intervals.withColumn("range", explode(range_ids)), allowMissingColumns=True
        )
        .drop("point")
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("key", isnull("rule"))
    )
    matched = merged.mapInArrow(
        _sweep_rules, merged.select("row", "rule", "action").schema
    )
    verdict = coalesce("action", lit(default))
    output_row = col("row").withField("rule", col("rule")).withField("verdict", verdict)
    return matched.select(output_row.alias("row")).select("row.*")


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _rule_intervals(rules: DataFrame) -> DataFrame:
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    return rules.filter((host != "") & col("action").isin(ALLOW, BLOCK)).select(
        _host_key(host).alias("key"),
        path.alias("path"),
        concat(host, path).alias("rule"),
        "action",
    )


def _range_boundaries(points: DataFrame) -> list[str]:
    """Sample boundary keys for one range per shuffle partition. They affect only load balancing."""
    n_ranges = int(points.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    fraction = min(_SAMPLES_PER_RANGE * n_ranges / max(points.count(), 1), 1.0)
    sample = points.sample(fraction, seed=0).select(
        left("point", lit(300)).alias("point")
    )
    sorted_points = sample.toArrow().sort_by("point")["point"]
    return sorted_points[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].unique().to_pylist()


def _range_index(point: Column, bounds: Sequence[str]) -> Column:
    """Count the sorted boundaries that are less than or equal to ``point``, by binary search."""
    bounds_array = lit(list(bounds)).cast("array<string>")
    strides = lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def binary_search(value: Column) -> Column:
        def advance(acc: Column, stride: Column) -> Column:
            return acc + when(
                get(bounds_array, acc + stride - 1) <= value, stride
            ).otherwise(0)

        return aggregate(strides, lit(0), advance)

    return let(point, binary_search)


class _ActiveHostRules:
    """The rules for a host whose key interval contains the current sweep position."""

    def __init__(self, key: str) -> None:
        self.key = key
        self.by_path: dict[str, tuple] = {}
        self.path_lengths: set[int] = set()

    def add(self, path: str, rule: str, action: str) -> None:
        candidate = (len(rule), len(self.key), action == BLOCK, rule, action)
        self.by_path[path] = max(candidate, self.by_path.get(path, candidate))
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple]:
        return filter(
            None, (self.by_path.get(path[:length]) for length in self.path_lengths)
        )


def _sweep_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        best_rules, actions = [], []
        columns = batch.select(["key", "path", "rule", "action"]).to_pydict().values()
        for key, path, rule, action in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                candidates = (
                    candidate for host in stack for candidate in host.fitting(path)
                )
                *_, best_rule, verdict = max(candidates, default=(None, None))
                best_rules.append(best_rule)
                actions.append(verdict)
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key))
            stack[-1].add(path, rule, action)
        match_arrays = [
            pa.array(column, batch["rule"].type) for column in (best_rules, actions)
        ]
        urls = batch["row"].filter(batch["rule"].is_null())
        yield pa.record_batch([urls, *match_arrays], ["row", "rule", "action"])
