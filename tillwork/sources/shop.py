"""Access the six shop tables through a single object."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwork.schema import (
    CATEGORIES,
    CUSTOMERS,
    KEY_NAMES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SELLERS,
    SHOP_TABLES,
    Table,
)
from tillwork.sources.warehouse import Release, Warehouse, empty_dataframe


class Shop:
    """An immutable collection of the six tables. Tables are loaded lazily, so unused ones need not exist."""

    def __init__(self, spark: SparkSession, open_table: Callable[[Table], DataFrame]):
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def empty(cls, spark: SparkSession) -> Shop:
        return cls(spark, lambda table: empty_dataframe(spark, table.ddl))

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def categories(self) -> DataFrame:
        return self[CATEGORIES]

    @property
    def sellers(self) -> DataFrame:
        return self[SELLERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def order_lines(self) -> DataFrame:
        return self[ORDER_LINES]

    def keyed(
        self, table: Table, *columns: Column | str, **columns_by_alias: str
    ) -> DataFrame:
        """Select the table's ``id``, aliased to its join key name, and the given columns.

        ``shop.keyed(PRODUCTS, "price", product_name="name")`` returns ``product_id, price, product_name``.
        """
        aliased_cols = [
            col(column).alias(alias) for alias, column in columns_by_alias.items()
        ]
        return self[table].select(
            col("id").alias(KEY_NAMES[table]), *columns, *aliased_cols
        )

    def with_tables(self, tables: Mapping[Table, DataFrame]) -> Shop:
        """Return a new shop with the given tables replaced."""
        overrides = dict(tables)
        return Shop(
            self.spark,
            lambda table: overrides[table] if table in overrides else self[table],
        )

    def with_rows(self, new_rows: Mapping[Table, DataFrame]) -> Shop:
        """Return a new shop with ``new_rows`` appended to the corresponding tables."""
        return self.with_tables(
            {table: self[table].unionByName(df) for table, df in new_rows.items()}
        )

    def create_views(self) -> None:
        """Register each table as a temporary view under its own name, such as ``shop_orders``."""
        for table in SHOP_TABLES:
            self[table].createOrReplaceTempView(table.name)


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table or feed from ``data_dir`` using its declared schema."""
    return (
        spark.read.schema(table.ddl)
        .parquet(table_path(data_dir, table))
        .select(table.columns)
    )


def open_shop(spark: SparkSession, folder: str) -> Shop:
    """Load the shop from a folder of ``<table>.parquet`` files or from a warehouse's latest release."""
    return load_shop_from_release(Warehouse(spark, folder).latest())


def load_shop_from_release(release: Release) -> Shop:
    """Load the shop as of ``release``, selecting the declared columns.

    If a job has widened the ``stock`` column, it stays ``bigint``.
    """
    spark = release.warehouse.spark

    def open_table(table: Table) -> DataFrame:
        if table.name in release.tables:
            return release.read(table.name).select(table.columns)
        if release.source not in (None, release.warehouse.root):
            return open_shop(spark, release.source)[table]
        return read_table(spark, release.warehouse.root, table)

    return Shop(spark, open_table)
