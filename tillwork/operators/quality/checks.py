"""Data quality checks for stored and incoming rows. Checks report violations without modifying data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    posexplode_outer,
    when,
)

from tillwork.functions.amounts import line_amount, money_sum
from tillwork.functions.parsing import parse_as_type
from tillwork.plans.joins import union_all
from tillwork.schema import FOREIGN_KEYS, INT, LONG, MONEY, SHOP_TABLES, TEXT, TIME
from tillwork.sources.dump import switch_on_table, with_parsed_fields
from tillwork.sources.shop import Shop


def conform_types(records: DataFrame) -> DataFrame:
    """Parse raw records into one typed row per field, with ``fits`` set if the value matches its column's type.

    An empty value is parsed as null and is valid. A malformed record yields one row with a null ``column_name``.
    """
    raw_value = col("raw")
    fields_df = (
        with_parsed_fields(records)
        .select(
            "record_id",
            "table_name",
            posexplode_outer("fields").alias("position", "raw"),
        )
        .select(
            "record_id",
            "raw",
            get(switch_on_table(lambda table: lit(table.columns)), "position").alias(
                "column_name"
            ),
            get(
                switch_on_table(lambda table: lit(list(table.types.values()))),
                "position",
            ).alias("kind"),
        )
    )

    def parse_if_type(data_type: str) -> Column:
        return when(col("kind") == data_type, parse_as_type(raw_value, data_type))

    typed_columns = {
        "int_value": coalesce(parse_if_type(LONG), parse_if_type(INT)),
        "money_value": parse_if_type(MONEY),
        "time_value": parse_if_type(TIME),
        "text_value": parse_if_type(TEXT),
    }
    is_valid = col("column_name").isNotNull() & greatest(
        raw_value.isNull(), *(col(name).isNotNull() for name in typed_columns)
    )
    return fields_df.withColumns(typed_columns).select(
        "record_id", "column_name", is_valid.alias("fits"), *typed_columns
    )


def check_primary_keys(shop: Shop, records: DataFrame | None = None) -> DataFrame:
    """Return the null and duplicate ids that the six tables would have after appending the raw ``records``.

    An unparseable id is treated as null. ``stored_count`` is the number of rows already stored with that id.
    """
    # Identify tables by index until the final select to keep the grouping key of this large aggregation small.
    id_dfs = [
        shop[table].select(lit(table_index), "id", lit(True))
        for table_index, table in enumerate(SHOP_TABLES)
    ]
    if records is not None:
        indexed_records = records.withColumn(
            "table", switch_on_table(lambda table: lit(SHOP_TABLES.index(table)))
        )
        raw_ids = with_parsed_fields(indexed_records.dropna(subset="table")).select(
            "table", get("fields", 0).alias("raw")
        )
        id_dfs.append(
            raw_ids.select("table", parse_as_type(col("raw"), LONG), lit(False))
        )
    table_name = get(lit([table.name for table in SHOP_TABLES]), "table")
    return (
        union_all(df.toDF("table", "id", "stored") for df in id_dfs)
        .groupBy("table", "id")
        .agg(count("*").alias("row_count"), count_if("stored").alias("stored_count"))
        .where(col("id").isNull() | (col("row_count") > 1))
        .select(table_name.alias("table_name"), "id", "row_count", "stored_count")
    )


def check_foreign_keys(shop: Shop) -> DataFrame:
    """Return one row per foreign key value that is null or has no matching parent row."""
    return union_all(
        shop[foreign_key.child]
        .join(shop.keyed(foreign_key.parent), foreign_key.column, "left_anti")
        .select(
            lit(foreign_key.child.name).alias("table_name"),
            lit(foreign_key.column).alias("column_name"),
            "id",
            col(foreign_key.column).alias("missing_id"),
        )
        for foreign_key in FOREIGN_KEYS
    )


def with_computed_total(shop: Shop) -> DataFrame:
    """Return every order with a ``computed`` column: the sum of its line amounts, or zero if it has no lines."""
    computed_totals = shop.order_lines.groupBy(col("order_id").alias("id")).agg(
        money_sum(line_amount()).alias("computed")
    )
    return shop.orders.join(computed_totals, "id", "left").fillna(0, ["computed"])


def reconcile_order_totals(shop: Shop) -> DataFrame:
    """Return orders whose recorded total is null or differs from the sum of their lines."""
    return (
        with_computed_total(shop)
        .select(
            col("id").alias("order_id"), col("total_amount").alias("stored"), "computed"
        )
        .where(~col("stored").eqNullSafe(col("computed")))
        .withColumn("difference", col("stored") - col("computed"))
    )
