"""Merge-on-read upserts that write rows only for changed keys.

A table is a Parquet directory with one partition per merge. Each key resolves to the latest merge that contains it.
A merge is written to a hidden directory and then renamed, so a failed merge leaves the table unchanged. Concurrent
writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltrack.operators.joins import union_all
from reeltrack.sources import files
from reeltrack.sources.scratch import Scratch
from reeltrack.sources.tables import create_small_dataframe

# Takes the existing rows for the changed keys and the incoming changes, and returns the new rows for those keys.
# Keys omitted from the result are left unchanged.
Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Marker file for a merge partition that contains a full snapshot of the table.
_COMPACTED_MARKER = "_COMPACTED"


class UpsertTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, *keys: str):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.keys = keys

    def exists(self) -> bool:
        return self._last_merge() > 0

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered on key columns. Later merges don't affect the result."""
        merge_ids = self._live_merges()
        df = (
            self._rows(merge_ids)
            if key_filter is None
            else self._rows(merge_ids).filter(key_filter)
        )
        if len(merge_ids) <= 1:
            return df.filter(F.isnull("_removed")).select(*self.schema.names)
        return self.spark.sql(self._current_rows("{rows}", merge_ids.start), rows=df)

    def view_text(self) -> str:
        """Return SQL equivalent to ``read`` over the table directory. A view defined by it reflects later merges."""
        location = files.qualify_path(self.spark, self.path).replace("`", "``")
        return self._current_rows(f"parquet.`{location}`", self._live_merges().start)

    def merge(
        self,
        changes: DataFrame,
        combine: Combine | None = None,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Upsert ``changes`` and return the rows written. Without ``combine``, rows with matching keys are replaced.

        Streaming jobs pass ``batch_id`` to keep the merge idempotent when a batch is replayed after a restart.
        """
        marker = None if batch_id is None else f"_BATCH_{batch_id}"
        last_merge_id = self._last_merge()
        if marker and files.exists(
            self.spark,
            files.join_path(
                self._folder(self._before_compactions(last_merge_id)), marker
            ),
        ):
            return create_small_dataframe(self.spark, [], self.schema)
        if combine is None or not last_merge_id:
            return self._append(
                combine(self.read(), changes) if combine else changes, marker
            )
        with Scratch(self.spark) as scratch:
            observation = Observation()
            first_key = F.col(self.keys[0])
            key_bounds = F.min(first_key).alias("low"), F.max(first_key).alias("high")
            changes = scratch.store(changes.observe(observation, *key_bounds))
            # Predicate pushdown skips row groups outside this range, which is nearly all of a date-keyed table.
            existing = self.read(
                first_key.between(observation.get["low"], observation.get["high"])
                | first_key.isNull()
            )
            return self._append(
                combine(self._joined(existing, changes, "semi"), changes), marker
            )

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Replace the rows for ``keys`` with the matching rows in ``df``. Keys with no match are deleted."""
        tombstones = self._joined(keys, df, "anti").withColumn("_removed", F.lit(True))
        self._append(union_all([self._joined(df, keys, "semi"), tombstones]))

    def compact(self) -> DataFrame:
        """Rewrite the table as a single merge so that reads are a plain scan. Earlier merges are no longer used."""
        return self._append(self.read(), _COMPACTED_MARKER)

    def _current_rows(self, source: str, first_merge_id: int) -> str:
        keys = ", ".join(self.keys)
        return f"""
            SELECT {", ".join(self.schema.names)}
            FROM (SELECT * FROM {source} WHERE merge >= {first_merge_id} AND _removed IS NULL) AS stored
            ANTI JOIN (
                SELECT {keys}, max(merge) AS last FROM {source} WHERE merge > {first_merge_id} GROUP BY {keys}
            ) AS later
            ON {" AND ".join(f"stored.{key} <=> later.{key}" for key in self.keys)} AND stored.merge < later.last
        """

    def _joined(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join on the key columns, wrapping them in a struct to make the comparison null-safe."""
        join_key = F.struct(*self.keys).alias("_key")
        return (
            left.select("*", join_key)
            .join(right.select(join_key).distinct(), "_key", how)
            .drop("_key")
        )

    def _append(self, df: DataFrame, marker: str | None = None) -> DataFrame:
        merge_id = self._last_merge() + 1
        temp_path = files.join_path(self.path, f"_draft-{uuid.uuid4().hex}")
        is_removed = (
            F.col("_removed")
            if "_removed" in df.columns
            else F.lit(None).cast("boolean").alias("_removed")
        )
        sorted_df = df.select(*self.schema.names, is_removed).sortWithinPartitions(
            *self.keys
        )
        sorted_df.write.parquet(temp_path, compression="snappy")
        if marker:
            files.write_text_atomically(self.spark, temp_path, marker, "")
        files.publish(self.spark, temp_path, self._folder(merge_id))
        return self._rows([merge_id]).select(*self.schema.names)

    def _folder(self, merge_id: int) -> str:
        return files.join_path(self.path, f"merge={merge_id}")

    def _last_merge(self) -> int:
        return max(
            (
                int(name.removeprefix("merge="))
                for name in files.list_visible_names(self.spark, self.path)
            ),
            default=0,
        )

    def _is_compaction(self, merge_id: int) -> bool:
        return files.exists(
            self.spark, files.join_path(self._folder(merge_id), _COMPACTED_MARKER)
        )

    def _before_compactions(self, merge_id: int) -> int:
        return next(
            candidate_id
            for candidate_id in range(merge_id, -1, -1)
            if not self._is_compaction(candidate_id)
        )

    def _live_merges(self) -> range:
        last_merge_id = self._last_merge()
        return range(
            next(filter(self._is_compaction, range(last_merge_id, 1, -1)), 1),
            last_merge_id + 1,
        )

    def _rows(self, merge_ids: Sequence[int]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("merge", "integer")
        )
        if not merge_ids:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, merge_ids))
        )
