"""Append raw records to the stored tables. Values, including order totals, are loaded as provided."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillwork.operators.change import Change, build_rejects
from tillwork.operators.loading.admission import validate_incoming
from tillwork.operators.outcomes import BAD_TYPE, LOADED
from tillwork.plans.joins import union_all
from tillwork.plans.parallel import ensure_parallelism
from tillwork.plans.scratch import materialize
from tillwork.schema import SHOP_TABLES, Table, get_shop_table
from tillwork.sources.dump import (
    cast_to_schema,
    switch_on_table,
    read_raw_rows,
    cast_records,
)
from tillwork.sources.shop import Shop


def bulk_load(shop: Shop, records: DataFrame) -> Change:
    """Append the dump records that pass their table's type and key checks, and reject the rest.

    The dump is read and parsed once. The report has each record's parsed ``id`` and ``outcome``.
    """
    # Sort by table so that the Parquet reader can skip other tables' records when filtering.
    typed = materialize(
        cast_records(ensure_parallelism(records).sortWithinPartitions("table_name"))
    )
    incoming = {
        table: typed.where(col("table_name") == table.name).select(
            "record_id", "well_typed", f"{table.name}.*"
        )
        for table in SHOP_TABLES
    }
    return _load_records(
        shop,
        typed.withColumn("id", switch_on_table(lambda table: col(table.name).id)),
        incoming,
    )


def load_file(
    shop: Shop, table: str, path: str, file_format: str, multiline: bool = False
) -> Change:
    """Load CSV, JSON Lines or Parquet files into one table, with the same validation as :func:`bulk_load`."""
    target = get_shop_table(table)
    typed = materialize(
        cast_to_schema(
            read_raw_rows(shop.spark, path, target, file_format, multiline), target
        )
    )
    return _load_records(
        shop, typed, {target: typed.select("record_id", "well_typed", *target.columns)}
    )


def _load_records(
    shop: Shop, records: DataFrame, incoming: Mapping[Table, DataFrame]
) -> Change:
    """Build a change that appends the valid rows and rejects the rest.

    Payloads make up most of ``records`` and are only needed for rejects, so the key checks run on ``incoming``,
    which omits them.
    """
    validated = validate_incoming(shop, incoming)
    reject_reasons = union_all(
        result.refused.select("record_id", "outcome") for result in validated.values()
    )
    outcome = when(col("well_typed"), coalesce("outcome", lit(LOADED))).otherwise(
        BAD_TYPE
    )
    classified = records.join(reject_reasons, "record_id", "left").withColumns(
        {"id": when(col("well_typed"), col("id")), "outcome": outcome}
    )
    return Change(
        classified.select("record_id", "table_name", "id", "outcome"),
        appended={
            table: result.loaded.select(table.columns)
            for table, result in validated.items()
        },
        refused=[
            build_rejects(
                classified,
                col("table_name"),
                "id",
                ["record_id", "file_format", "payload"],
            )
        ],
    )
