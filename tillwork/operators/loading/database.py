"""Register the six tables as a database in the Spark catalog, for tools that access tables by name rather than path.

A database is a warehouse whose releases store the catalog names. Every job that publishes to it repoints the
names to the new tables, and any session can re-register them from the warehouse location alone.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tillwork.plans.joins import union_all
from tillwork.schema import SHOP_TABLES, Table
from tillwork.sources.catalog import check_view_name
from tillwork.sources.shop import Shop, open_shop, load_shop_from_release
from tillwork.sources.versions import content_version, short_hash
from tillwork.sources.warehouse import Release, Warehouse, Write

_CREATE_STEP = "store database"


def create_tables(shop: Shop, database: str | None, location: str) -> Shop:
    """Create a database with the six typed tables, populated from ``shop``, which may be empty.

    If ``location`` already contains a shop, its rows are preserved. Raises ``FileExistsError`` unless its
    current or initial rows match those of ``shop``.
    """
    latest = Warehouse(shop.spark, location).latest()
    if _has_shop_tables(latest) and not _is_derived_from(shop, latest):
        raise FileExistsError(f"{latest.warehouse.root} holds a shop from other input")
    return _load_shop_from_catalog(open_or_create(shop, location, database))


def open_or_create(shop: Shop, location: str, database: str | None = None) -> Release:
    """Return the latest release of the database at ``location``. ``shop`` is read only if no shop is stored there.

    ``database`` defaults to the existing name or, if there is none, to a name derived from the location.
    """
    warehouse = Warehouse(shop.spark, location)
    latest = warehouse.latest()
    prefix = database or f"shop_{short_hash(warehouse.root)}"
    qualified_names = {table.name: f"{prefix}.{table.name}" for table in SHOP_TABLES}
    if latest.names and (database is None or qualified_names == latest.names):
        return reopen_database(shop.spark, location)
    for table, name in qualified_names.items():
        check_view_name(shop.spark, name, warehouse.table_folder(table))
    source = load_shop_from_release(latest) if _has_shop_tables(latest) else shop
    missing = {
        table.name: Write(source[table])
        for table in SHOP_TABLES
        if table.name not in latest.tables
    }
    first_release_number = latest.marks.get(_CREATE_STEP, latest.number + 1)
    published = warehouse.publish(
        missing,
        replace(latest, names=qualified_names),
        {_CREATE_STEP: first_release_number},
    )
    published.register(latest.tables)
    return published


def reopen_database(spark: SparkSession, location: str) -> Release:
    """Return the latest release of the database at ``location`` and register its tables in this session."""
    release = Warehouse(spark, location).latest()
    if not release.names:
        raise FileNotFoundError(f"{release.warehouse.root} holds no database")
    release.register()
    return release


def open_database(spark: SparkSession, location: str) -> Shop:
    """Return the current tables of the database at ``location`` and register them for use in ``spark.sql``."""
    return _load_shop_from_catalog(reopen_database(spark, location))


def ensure_replaceable(warehouse: Warehouse, step: str) -> Release:
    """Return the latest release. Raise ``FileExistsError`` if it has a shop and was not published by ``step``."""
    latest = warehouse.latest()
    if _has_shop_tables(latest) and latest.marks.get(step) != latest.number:
        raise FileExistsError(f"{warehouse.root} already holds a shop")
    return latest


def describe_columns(shop: Shop) -> DataFrame:
    """Return the stored data type and non-null count of every column."""

    def describe_table(table: Table) -> DataFrame:
        df = shop[table]
        column_stats = [
            struct(lit(column), lit(dtype), count(column))
            for column, dtype in df.dtypes
        ]
        return df.agg(array(column_stats).alias("facts")).select(
            lit(table.name), inline("facts")
        )

    return union_all(
        describe_table(table).toDF(
            "table_name", "column_name", "data_type", "value_count"
        )
        for table in SHOP_TABLES
    )


def _has_shop_tables(release: Release) -> bool:
    return release.source is not None or any(
        table.name in release.tables for table in SHOP_TABLES
    )


def _load_shop_from_catalog(release: Release) -> Shop:
    spark = release.warehouse.spark
    return Shop(spark, lambda table: spark.table(release.names[table.name]))


def _is_derived_from(shop: Shop, release: Release) -> bool:
    def compute_version(snapshot: Shop) -> str:
        return content_version(*(snapshot[table] for table in SHOP_TABLES))

    release_numbers = sorted(
        {release.marks.get(_CREATE_STEP, release.number), release.number}
    )
    snapshots = [
        load_shop_from_release(release.warehouse.release(number))
        for number in release_numbers
    ]
    sources = [open_shop(shop.spark, release.source)] if release.source else []
    return compute_version(shop) in map(compute_version, snapshots + sources)
