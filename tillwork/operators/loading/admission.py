"""Enforce primary and foreign key constraints on incoming rows.

A single aggregation over all primary and foreign keys finds the violations, and only those are joined back. Violations
are usually few, so the rows are not shuffled, and partial aggregation reduces a skewed foreign key to one row per task.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillwork.operators.outcomes import (
    BAD_TYPE,
    DUPLICATE_KEY,
    MISSING_PARENT,
    NULL_KEY,
)
from tillwork.plans.joins import union_all, with_match_flag
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize
from tillwork.schema import (
    DEPENDENCY_LEVELS,
    SHOP_TABLES,
    Table,
    get_outgoing_foreign_keys,
)
from tillwork.sources.shop import Shop

# Root tables never reject a row for a missing parent, so the first two dependency levels can run in the same stage.
_VALIDATION_STAGES = (
    (*DEPENDENCY_LEVELS[0], *DEPENDENCY_LEVELS[1]),
    *DEPENDENCY_LEVELS[2:],
)


@dataclass(frozen=True)
class ValidationResult:
    """A table's ``incoming`` rows and its ``refused`` rows with their ``outcome``. Only ``refused`` is materialized."""

    incoming: DataFrame
    refused: DataFrame

    @property
    def loaded(self) -> DataFrame:
        return self.incoming.where(_has_valid_id()).join(
            self.refused.where(_has_valid_id()).select("id"), "id", "left_anti"
        )


def validate_incoming(
    shop: Shop, incoming: Mapping[Table, DataFrame]
) -> dict[Table, ValidationResult]:
    """Validate incoming rows in dependency order. Each DataFrame must have its table's columns and ``well_typed``.

    Ids must be new and unique within the batch. Foreign keys must reference existing or accepted rows,
    so rejecting a parent cascades to its children.
    """
    violations, results = _find_key_violations(shop, incoming), {}
    for stage in _VALIDATION_STAGES:
        tables = [table for table in stage if table in incoming]
        results |= run_concurrently(
            shop.spark,
            lambda table: _validate_table(table, incoming[table], violations, results),
            tables,
        )
    return results


def _find_key_violations(shop: Shop, incoming: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ``(table, id, taken, absent)`` for each incoming primary or foreign key value with either flag set.

    An id is ``taken`` if it occurs more than once across existing and incoming rows. It is ``absent`` if it
    is not already stored and does not occur exactly once among the incoming ids.
    """

    def extract_keys(table: Table) -> DataFrame:
        key_columns = [
            (table, "id"),
            *((key.parent, key.column) for key in get_outgoing_foreign_keys(table)),
        ]
        key_structs = (
            struct(
                _table_ordinal(target_table),
                col(column).alias("id"),
                lit(column == "id").alias("own"),
            )
            for target_table, column in key_columns
        )
        return (
            incoming[table]
            .where(_has_valid_id())
            .select(inline(array(*key_structs)))
            .where(col("id").isNotNull())
        )

    join_keys = ["table", "id"]
    incoming_count = col("sent")
    is_stored = col("stored")
    key_counts = (
        union_all(map(extract_keys, incoming))
        .groupBy(join_keys)
        .agg(count_if("own").alias("sent"))
    )
    tables_to_scan = dict.fromkeys(
        [
            *incoming,
            *(
                key.parent
                for table in incoming
                for key in get_outgoing_foreign_keys(table)
            ),
        ]
    )
    # A small batch is broadcast for this join, so the existing tables are scanned without a shuffle.
    existing_keys = union_all(
        shop[table].select(_table_ordinal(table), "id") for table in tables_to_scan
    ).join(key_counts, join_keys)
    candidates = union_all(
        [
            key_counts.where(incoming_count != 1),
            existing_keys.withColumn("found", lit(True)),
        ]
    )
    key_status = candidates.groupBy(*join_keys, "sent").agg(
        (count("found") > 0).alias("stored")
    )
    flags = {"taken": incoming_count + is_stored.cast("int") > 1, "absent": ~is_stored}
    return materialize(
        key_status.withColumns(flags)
        .where("taken OR absent")
        .select(*join_keys, *flags)
    )


def _table_ordinal(table: Table) -> Column:
    return lit(SHOP_TABLES.index(table)).alias("table")


def _has_valid_id() -> Column:
    return col("well_typed") & col("id").isNotNull()


def _validate_table(
    table: Table,
    df: DataFrame,
    violations: DataFrame,
    results: Mapping[Table, ValidationResult],
) -> ValidationResult:
    def get_flagged_ids(target_table: Table, flag: str) -> DataFrame:
        return violations.where(
            (col("table") == _table_ordinal(target_table)) & col(flag)
        ).select("id")

    flagged_df = with_match_flag(df, get_flagged_ids(table, "taken"), "taken")
    is_orphan = lit(False)
    for key in get_outgoing_foreign_keys(table):
        missing_ids = get_flagged_ids(key.parent, "absent")
        if key.parent in results:
            missing_ids = missing_ids.union(
                results[key.parent]
                .refused.where(col("outcome") == MISSING_PARENT)
                .select("id")
            )
        flagged_df = with_match_flag(
            flagged_df, missing_ids.toDF(key.column), f"unknown_{key.column}"
        )
        is_orphan |= col(key.column).isNull() | col(f"unknown_{key.column}")
    outcome = (
        when(~col("well_typed"), BAD_TYPE)
        .when(col("id").isNull(), NULL_KEY)
        .when(col("taken"), DUPLICATE_KEY)
        .when(is_orphan, MISSING_PARENT)
    )
    rejected_df = flagged_df.where(outcome.isNotNull()).select(
        *df.columns, outcome.alias("outcome")
    )
    return ValidationResult(df, materialize(rejected_df))
