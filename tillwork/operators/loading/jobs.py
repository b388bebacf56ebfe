"""Create, load, back up and sample the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tillwork import files
from tillwork.operators.change import run_change
from tillwork.operators.loading import backup, bulk, database, sample, setup
from tillwork.schema import IMPORT_RECORDS, get_shop_table
from tillwork.sources.dump import read_raw_rows
from tillwork.sources.shop import open_shop
from tillwork.sources.text_dump import write_dump
from tillwork.sources.versions import content_version
from tillwork.sources.warehouse import Warehouse


def setup_shop_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a warehouse from the input tables, enforcing key constraints, and publish the four standard reports."""
    return setup.summary(
        setup.set_up(open_shop(spark, data_dir), Warehouse(spark, output_dir))
    )


def bulk_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the raw CSV and JSON dump to the six tables, rejecting records with invalid types or keys."""
    return run_change(spark, data_dir, output_dir, bulk.bulk_load, IMPORT_RECORDS)


def load_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    path: str,
    file_format: str = "csv",
    multiline: bool = False,
) -> DataFrame:
    """Append CSV, JSON Lines or Parquet files to one table, rejecting rows with invalid types or keys."""
    options = {
        "table": table,
        "path": files.qualify_path(spark, path),
        "file_format": file_format,
        "multiline": multiline,
    }
    batch_id = content_version(
        read_raw_rows(
            spark, path, get_shop_table(table), file_format, multiline
        ).select("payload")
    )
    return run_change(
        spark, data_dir, output_dir, bulk.load_file, batch=batch_id, **options
    )


def create_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    name: str | None = None,
) -> DataFrame:
    """Copy the six tables into a database in the Spark catalog, and list its columns.

    The default ``name`` is derived from ``output_dir``. Rerunning with the same directory re-registers the tables
    and preserves changes made by later jobs. Rerunning with different input raises ``FileExistsError``.
    """
    location = Warehouse(spark, output_dir).root
    return database.describe_columns(
        database.create_tables(open_shop(spark, data_dir), name, location)
    )


def backup_and_restore_shop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dump the six tables as text, restore them from the dump alone, and verify that the copy matches the original.

    One dump is written per input version, under ``dumps`` in ``output_dir``.
    """
    return backup.serialize_records(
        backup.verify_backup_round_trip(
            open_shop(spark, data_dir), Warehouse(spark, output_dir)
        )
    )


def backup_shop(spark: SparkSession, data_dir: str, *, dump_dir: str) -> DataFrame:
    """Dump the six tables as CSV with a manifest, and return the row count of each table."""
    manifest = write_dump(open_shop(spark, data_dir), dump_dir)
    counts = [
        struct(lit(name), lit(table["rows"]).cast("bigint"))
        for name, table in manifest["tables"].items()
    ]
    return spark.range(1).select(inline(array(counts))).toDF("table_name", "row_count")


def restore_shop(spark: SparkSession, data_dir: str, *, output_dir: str) -> DataFrame:
    """Restore the six tables from the dump in the input directory, and list their columns."""
    return database.describe_columns(
        backup.restore(data_dir, Warehouse(spark, output_dir))
    )


def extract_sample_shop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "shop_customers",
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Extract a self-contained sample: a random fraction of the customers, their orders and all referenced rows.

    Set ``table`` to sample from another table, for example sellers with their products and buyers.
    """
    sampled = sample.sample_shop(
        open_shop(spark, data_dir), get_shop_table(table), share, seed
    )
    return sample.get_row_ids(
        sample.publish_sample(sampled, Warehouse(spark, output_dir))
    )
