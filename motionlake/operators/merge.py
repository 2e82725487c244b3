"""Keyed upsert of versioned records without a transactional table format.

The merge keeps a state table with the latest record of every key,
whatever its consent, and derives the published table from it. The latest
record is the maximum of a total order on rows, so applying deliveries
twice, late or in any order gives the same state: the merge is a
join-semilattice update. Deleted keys stay in the state as tombstones, which
is what stops an older, re-delivered record from bringing them back.

A purge may blank a key's record in the state and set :data:`PURGED`. Nothing is
left of it to compare but the date, so only a record of a later date replaces it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.lake import Lake
from motionlake.operators.latest import latest_by


#: State column that marks blanked records.
PURGED = "purged"


class LatestMerge:
    """Latest-record state plus a published, filtered view of it."""

    def __init__(
        self,
        lake: Lake,
        *,
        key: str,
        order: Sequence[str],
        keep: Callable[[], Column],
        state: str,
        target: str,
        zone: str = "trusted",
        target_format: str = "parquet",
    ):
        self.lake = lake
        self.key = key
        self.order = list(order)
        self.keep = keep
        self.state = state
        self.target = target
        self.zone = zone
        self.target_format = target_format

    def _write(self, current: DataFrame) -> DataFrame:
        # The new state has files of its own; those of the old one, which it is computed from, stay.
        current = self.lake.publish(current, self.zone, self.state)
        return self.lake.publish(current.where(self.keep()).drop(PURGED), self.zone, self.target, fmt=self.target_format)

    def initialize(self, records: DataFrame) -> DataFrame:
        """Replace the state with the latest record per key of ``records``."""
        return self._write(latest_by(records, self.key, self.order))

    def apply(self, records: DataFrame) -> DataFrame:
        """Upsert ``records``: insert new keys, update newer versions, delete filtered-out keys."""
        if not self.lake.exists(self.state):
            return self.initialize(records)
        prior = self.lake.table(self.state)
        if PURGED in prior.columns:
            blanked = prior.where(PURGED).select(self.key, F.col(self.order[0]).alias("_until"), F.lit(True).alias("_blanked"))
            later = F.col(self.order[0]).isNotNull() & (F.col("_until").isNull() | (F.col(self.order[0]) > F.col("_until")))
            columns = records.columns
            records = records.join(blanked, self.key, "left").where(F.col("_blanked").isNull() | later)
            records = records.select(*columns, F.lit(False).alias(PURGED))
        return self._write(latest_by(prior.select(*records.columns).unionByName(records), self.key, self.order))
