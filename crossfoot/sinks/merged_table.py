"""A merge-on-read Parquet table that supports upserts through atomic loads.

Plain Parquet cannot be updated in place, and overwriting a table while reading it loses data if
the job fails midway. Each load therefore writes only its changes, to ``load=<n>/part=<key>``, and
is committed by Spark's ``_SUCCESS`` marker. Reads merge the changes into the current rows.

Every tenth load also compacts the previous nine, every hundredth the previous ninety-nine, and so
on. The active loads can thus be derived from the load count alone, with at most nine per digit, and
a row is rewritten only once per digit. Concurrent writers are not supported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from crossfoot import folders
from crossfoot.errors import UnwritableOutputError
from crossfoot.sinks.files import replace_table

Combine = Callable[[DataFrame], DataFrame]

LOADS_PER_MERGE = 10


class MergedTable:
    """A merge-on-read table stored at ``path``.

    ``combine`` reduces rows to one per key, and its output must be combinable with further rows.
    ``partition_expr`` maps a key to a non-null number or date, used for partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Combine,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._combine = lambda df: combine(df).to(self.schema)
        self._partition = partition_expr

    def next_load(self) -> int:
        """Return the next load number."""
        return _count_completed_loads(self.spark, self.path)

    def partitions(self) -> list[str]:
        """Return the table's partition values, sorted."""
        load_paths = (
            f"{self.path}/load={load_no}"
            for load_no in _get_active_loads(self.next_load())
        )
        partition_dirs = (
            name
            for load_path in load_paths
            for name in folders.find(self.spark, load_path, "part=*")
        )
        return sorted({name.removeprefix("part=") for name in partition_dirs})

    def read(
        self,
        partitions: Collection[object] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``partitions`` or the keys in ``among``."""
        loads = _get_active_loads(self.next_load())
        df = self._changes(loads, partitions)
        if among is not None:
            df = df.join(among, among.columns, "semi").select(*self.schema.names)
        return self._combine(df) if len(loads) > 1 else df

    def merge(self, changes_df: DataFrame, load_no: int | None = None) -> None:
        """Upsert changes as a new load. Streams pass their batch ID to make replays idempotent."""
        next_load_no = self.next_load()
        load_no = next_load_no if load_no is None else load_no
        if load_no > next_load_no:
            raise UnwritableOutputError(f"{self.path} has lost its load {next_load_no}")
        if load_no < next_load_no:
            return
        df = changes_df.to(self.schema)
        if loads_to_compact := sorted(
            set(_get_active_loads(load_no)) - set(_get_active_loads(load_no + 1))
        ):
            df = df.union(self._changes(loads_to_compact))
        df = self._combine(df)
        if self._partition is None:
            partitioned_df = df.withColumn("part", lit("all"))
        else:
            partitioned_df = df.withColumn("part", self._partition).hint(
                "rebalance", "part"
            )
        replace_table(
            partitioned_df, f"{self.path}/load={load_no}", partition_by="part"
        )

    def _changes(
        self, loads: Sequence[int], partitions: Collection[object] | None = None
    ) -> DataFrame:
        partition_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        )
        patterns = (f"load={load_no}/part={partition_glob}" for load_no in loads)
        matched_patterns = [
            pattern
            for pattern in patterns
            if folders.count(self.spark, self.path, pattern)
        ]
        paths = (
            f"{folders.escape_glob(self.path)}/{pattern}"
            for pattern in matched_patterns
        )
        return self.spark.read.schema(self.schema).parquet(*paths)


def make_latest_load_combiner(*keys: str) -> Combine:
    """Return a combiner that deduplicates by key, keeping the row with the highest ``load_no``."""

    def combine(df: DataFrame) -> DataFrame:
        value_struct = struct(*(name for name in df.columns if name not in keys))
        latest_df = df.groupBy(*keys).agg(
            max_by(value_struct, "load_no").alias("latest")
        )
        return latest_df.select(*keys, "latest.*")

    return combine


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List partition directories superseded by compaction, which a retention job may delete."""
    load_count = _count_completed_loads(spark, path)
    superseded_dirs = {
        f"load={load_no}"
        for load_no in set(range(load_count)) - set(_get_active_loads(load_count))
    }
    partition_dirs = folders.find(spark, path, "load=*/part=*")
    return [
        f"{path}/{folder}"
        for folder in partition_dirs
        if folder.split("/")[0] in superseded_dirs
    ]


def _count_completed_loads(spark: SparkSession, path: str) -> int:
    """Count committed loads. They commit in order, so binary search avoids a directory listing."""

    def is_missing(load_no: int) -> bool:
        return not folders.is_file(spark, f"{path}/load={load_no}/_SUCCESS")

    upper_bound = 0
    while not is_missing(upper_bound):
        upper_bound = 2 * upper_bound + 1
    return bisect_left(
        range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
    )


def _get_active_loads(load_count: int) -> list[int]:
    """Return the loads that cover every change in the first ``load_count`` loads exactly once."""
    active_loads, span = [], 1
    while load_count:
        if load_count % (span * LOADS_PER_MERGE):
            active_loads.append(load_count - 1)
            load_count -= span
        else:
            span *= LOADS_PER_MERGE
    return active_loads
