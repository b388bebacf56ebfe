"""Restore a shop from a text dump and verify backups with a dump and restore round trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwork import files
from tillwork.operators.loading.database import ensure_replaceable
from tillwork.plans.joins import union_all
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import scratch_scope
from tillwork.schema import SHOP_TABLES, Table
from tillwork.sources.shop import Shop, load_shop_from_release
from tillwork.sources.text_dump import (
    MANIFEST_FILE,
    to_csv_record,
    read_dump,
    read_manifest,
    write_dump,
)
from tillwork.sources.versions import content_version
from tillwork.sources.warehouse import ReleaseCheck, Warehouse

_RESTORE_STEP = "restore"


def restore(
    dump_dir: str, warehouse: Warehouse, check: ReleaseCheck | None = None
) -> Shop:
    """Atomically publish the six tables of a dump, unless they are already the latest release.

    Fails if the warehouse's shop tables were last written by anything other than a restore.
    """
    step = f"restore {read_manifest(warehouse.spark, dump_dir)['folder']}"
    base = ensure_replaceable(warehouse, _RESTORE_STEP)
    if base.marks.get(step) == base.number:
        return load_shop_from_release(base)
    with scratch_scope():
        staged = read_dump(dump_dir, base)
        return load_shop_from_release(
            warehouse.publish(
                {}, staged, dict.fromkeys([_RESTORE_STEP, step], base.number + 1), check
            )
        )


def verify_backup_round_trip(shop: Shop, warehouse: Warehouse) -> Shop:
    """Dump a shop under the warehouse root and restore it there, publishing the copy only if every row matches."""
    ensure_replaceable(warehouse, _RESTORE_STEP)
    dump_dir = f"{warehouse.root}/dumps/{content_version(*(shop[table] for table in SHOP_TABLES))}"
    if not files.exists(shop.spark, f"{dump_dir}/{MANIFEST_FILE}"):
        write_dump(shop, dump_dir)
    return restore(
        dump_dir,
        warehouse,
        lambda release: assert_shops_equal(shop, load_shop_from_release(release)),
    )


def assert_shops_equal(expected: Shop, actual: Shop) -> None:
    """Raise ``RuntimeError`` unless both shops have the same schemas and rows, including duplicate counts."""

    def describe_mismatch(table: Table) -> str | None:
        if expected[table].dtypes != actual[table].dtypes:
            return f"has the types {actual[table].dtypes}"
        # Unlike exceptAll, a signed count per row detects both missing and extra rows. Missing rows sort first.
        signed_rows = (
            actual[table]
            .withColumn("sign", lit(1))
            .union(expected[table].withColumn("sign", lit(-1)))
        )
        net_counts = signed_rows.groupBy(expected[table].columns).agg(
            F.sum("sign").alias("balance")
        )
        first_mismatch = (
            net_counts.where(col("balance") != 0).orderBy("balance", "id").first()
        )
        if first_mismatch is None:
            return None
        row_count_diff = actual[table].count() - expected[table].count()
        return (
            f"has {row_count_diff:+} rows"
            if row_count_diff
            else f"differs in the row with id {first_mismatch.id}"
        )

    mismatches = run_concurrently(expected.spark, describe_mismatch, SHOP_TABLES)
    if any(mismatches.values()):
        raise RuntimeError(
            "; ".join(
                f"the copy of {table.name} {message}"
                for table, message in mismatches.items()
                if message
            )
        )


def serialize_records(shop: Shop) -> DataFrame:
    """Return ``(table_name, id, record)`` for every row, where ``record`` is its CSV text in a dump."""

    def serialize_table(table: Table) -> DataFrame:
        record = to_csv_record(dict(shop[table].dtypes)).alias("record")
        return shop[table].select(lit(table.name).alias("table_name"), "id", record)

    return union_all(map(serialize_table, SHOP_TABLES))
