"""Merge feed entries into a table.

Only the entry with the highest ``seq`` per id is considered, even if that entry is rejected.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillwork.operators.change import Change, build_rejects
from tillwork.operators.keys import find_existing_ids, with_orphan_flag
from tillwork.operators.outcomes import (
    DELETED,
    INSERTED,
    KEPT,
    MISSING_PARENT,
    NULL_KEY,
    UNKNOWN_ID,
    UPDATED,
)
from tillwork.operators.row_versions import to_row_versions
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.schema import KEY_NAMES, Table
from tillwork.sources.feeds import latest
from tillwork.sources.shop import Shop


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging feed entries into ``columns`` of ``table``.

    ``insert``: insert unknown ids instead of rejecting them.
    ``null_keeps``: keep the existing value when the source value is null.
    ``set_once``: columns that are updated only while their existing value is null.
    ``recalled``: columns whose pre-merge values are included with each decision, in the ``old`` struct.
    """

    table: Table
    columns: Collection[str]
    insert: bool = False
    null_keeps: bool = False
    set_once: Collection[str] = ()
    recalled: Collection[str] = ()

    def updated(self, column: str, source_value: Column) -> Column:
        if column in self.set_once:
            return coalesce(column, source_value)
        return coalesce(source_value, column) if self.null_keeps else source_value


class Merge:
    """A batch of feed entries evaluated against a shop. An entry whose ``op`` is ``delete`` deletes its row.

    Only the merge decisions are materialized, and their count is bounded by the batch size. A small batch
    can therefore update a large table without shuffling it.
    """

    def __init__(self, shop: Shop, rule: MergeRule, entries: DataFrame):
        self._shop = shop
        self._rule = rule
        self._key = KEY_NAMES[rule.table]
        self._entries = entries.select("seq", "op", self._key, *rule.columns)

        existing_rows = find_existing_ids(
            shop, rule.table, entries, *rule.recalled
        ).select(self._key, struct("*").alias("old"))
        latest_entries = latest(self._entries, self._key).join(
            existing_rows, self._key, "left"
        )
        latest_entries = latest_entries.withColumn("stored", col("old").isNotNull())
        is_delete = col("op") == "delete"
        outcome = (
            when(col(self._key).isNull(), NULL_KEY)
            .when(~col("stored") & (is_delete | lit(not rule.insert)), UNKNOWN_ID)
            .when(is_delete, DELETED)
            .when(col("orphan"), MISSING_PARENT)
            .when(col("stored"), UPDATED)
            .otherwise(INSERTED)
        )
        checked_entries = with_orphan_flag(
            latest_entries, shop, rule.table, allow_null=rule.null_keeps
        )
        self.decisions = materialize(
            checked_entries.withColumn("outcome", outcome).drop("orphan")
        )

    @property
    def outcomes(self) -> DataFrame:
        """One row per id in the table or batch, with merged values, ``old_<column>`` per rule column, and ``outcome``."""
        table = self._rule.table
        columns = self._rule.columns
        decisions = self.decisions.withColumnRenamed(self._key, "id")
        matched_entries = decisions.where("stored").select(
            "id", "outcome", struct(*columns).alias("given")
        )
        merged_values = {
            name: self._rule.updated(name, col("given")[name]) for name in columns
        }
        updates = {
            name: when(col("outcome") == UPDATED, merged_values[name]).otherwise(
                col(name)
            )
            for name in columns
        }
        existing_rows = (
            self._shop[table]
            .join(matched_entries, "id", "left")
            .withColumns({f"old_{name}": col(name) for name in columns})
            .withColumns(
                {
                    **updates,
                    "outcome": coalesce("outcome", lit(KEPT)),
                    "stored": lit(True),
                }
            )
        )
        inserts = [
            when(col("outcome") == INSERTED, col(name)).alias(name) for name in columns
        ]
        unmatched_entries = decisions.where(~col("stored")).select(
            "id", "outcome", "stored", *inserts
        )
        return union_all([existing_rows.drop("given"), unmatched_entries])

    @property
    def rows(self) -> DataFrame:
        """The table after the merge."""
        exists_after_merge = (col("stored") & (col("outcome") != DELETED)) | (
            col("outcome") == INSERTED
        )
        return self.outcomes.where(exists_after_merge).select(self._rule.table.columns)

    @property
    def rejects(self) -> DataFrame:
        """The latest entry per id where it was rejected, plus every distinct entry with a null key."""
        null_key_entries = (
            self._entries.where(col(self._key).isNull())
            .distinct()
            .withColumn("outcome", lit(NULL_KEY))
        )
        decisions = union_all(
            [null_key_entries, self.decisions.where(col(self._key).isNotNull())]
        )
        return build_rejects(
            decisions, self._rule.table, self._key, self._entries.columns
        )

    @property
    def versions(self) -> DataFrame:
        """Row versions from the latest entry per id. A delete counts as applied even if it arrives before its row."""
        is_applied = col("outcome").isin(INSERTED, UPDATED) | (col("op") == "delete")
        return to_row_versions(self._rule.table, self.decisions, is_applied)

    def change(self, *report_columns: str) -> Change:
        """Return the merge as a change reporting ``report_columns`` (default: all table columns) and ``outcome``."""
        table = self._rule.table
        report = self.outcomes.select(*(report_columns or table.columns), "outcome")
        return Change(
            report,
            replaced={table: self.rows},
            refused=[self.rejects],
            versions=[self.versions],
        )
