"""Hash bucketing for stored tables, so that key lookups avoid a full table scan."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from offerlab.runtime import collect_if_small

MIN_BUCKETS = 8
ROWS_PER_BUCKET = 50_000_000

_ROWS_PER_PAGE = 2000
_MAX_PUSHED_KEYS = 500
# Parquet skips pages per key for IN lists up to this size. Longer lists are pushed down only as a min/max range.
_KEYS_PER_LIST = 10


@dataclass
class Buckets:
    """Table layout with one partition directory per hash bucket of the 64-bit ``key``, and files sorted by that key."""

    key: str
    # ID of the commit that last rewrote each bucket. Rows written to that bucket by earlier commits are obsolete.
    rewritten_in: list[str]

    @classmethod
    def for_table(cls, key: str, n_rows: int) -> "Buckets":
        return cls(key, [""] * max(MIN_BUCKETS, math.ceil(n_rows / ROWS_PER_BUCKET)))

    def number(self) -> Column:
        return F.expr(
            f"int(pmod(xxhash64(bigint({self.key})), {len(self.rewritten_in)}))"
        ).alias("bucket")

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer. Rebalancing writes one file per small bucket and splits large ones across tasks."""
        bucketed = (
            rows.select("*", self.number())
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", self.key)
        )
        return bucketed.write.partitionBy("bucket").option(
            "parquet.page.row.count.limit", _ROWS_PER_PAGE
        )

    def in_force(self) -> Column:
        min_commit_ids = ", ".join(f"'{commit_id}'" for commit_id in self.rewritten_in)
        return F.expr(f"commit_id >= array({min_commit_ids})[bucket]")

    def holding(self, lookup_keys: DataFrame) -> Column:
        """Return a filter that prunes partitions for ``lookup_keys`` and, for small key sets, skips Parquet pages."""
        keys = lookup_keys.select(self.key, self.number()).dropna().distinct()
        collected = collect_if_small(keys, _MAX_PUSHED_KEYS)
        if collected is None:
            return F.expr(
                _in_predicate(
                    "bucket",
                    [row.bucket for row in keys.select("bucket").distinct().collect()],
                )
            )
        return F.expr(
            " AND ".join(
                _in_predicate(name, sorted(set(collected[name].to_pylist())))
                for name in collected.column_names
            )
        )


def _in_predicate(name: str, values: list[int]) -> str:
    if len(values) > _KEYS_PER_LIST:
        middle = len(values) // 2
        return f"({_in_predicate(name, values[:middle])} OR {_in_predicate(name, values[middle:])})"
    return f"{name} IN ({', '.join(map(str, values))})" if values else "false"
