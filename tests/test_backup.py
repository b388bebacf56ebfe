"""Test lossless text dumps, corruption detection and referential integrity of samples. All text is synthetic."""

import csv
import json
import random
import shutil
from pathlib import Path
from zlib import crc32

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows, settings, work_done
from tests.support.inputs import read_rows
from tests.support.small_shop import SMALL_SHOP
from tillwork import Warehouse, open_shop
from tillwork.operators.loading import backup, jobs, sample
from tillwork.operators.maintenance.jobs import reprice_products
from tillwork.schema import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SELLERS,
    SHOP_TABLES,
    get_incoming_foreign_keys,
    get_outgoing_foreign_keys,
)
from tillwork.sources.text_dump import MANIFEST_FILE, InvalidDumpError, write_dump

EDGE_CASE_STRINGS = [
    "",
    " ",
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r",
    "\r\n",
    "\\",
    "\x00",
    "\ufeff",
    "I\u0307",
    "🎁",
    '\n7,"a","b"\n',
]


@pytest.fixture(scope="module")
def good_dump(spark, small_dir, tmp_path_factory):
    """Write a valid dump whose stock values exceed 32 bits, as can happen after applying stock movements."""
    shop = open_shop(spark, small_dir)
    dump_dir = tmp_path_factory.mktemp("dump")
    write_dump(
        shop.with_tables({PRODUCTS: shop.products.withColumn("stock", lit(2**40))}),
        str(dump_dir),
    )
    return dump_dir


@pytest.fixture
def dump(good_dump, tmp_path):
    """Copy the dump without the file system's hidden checksum files, as an external tool would."""
    return shutil.copytree(
        good_dump, tmp_path / "copy", ignore=shutil.ignore_patterns(".*")
    )


@pytest.mark.usefixtures("split_groups")
def test_edge_case_values_round_trip_across_many_input_splits(
    spark, inputs, output_dir
):
    rng = random.Random(0)
    texts = [
        None,
        *EDGE_CASE_STRINGS,
        *("".join(rng.choices(EDGE_CASE_STRINGS, k=9)) for _ in range(300)),
        'long "line"\n' * 2000,
    ]
    sellers = [
        (seller_id, rng.choice(texts[:16]), text)
        for seller_id, text in enumerate(texts)
    ]
    timestamps = [
        "0001-01-01",
        "1582-10-10 12:00",
        "2025-03-09 02:30:00.000010",
        "9999-12-31 23:59:59.999999",
    ]
    orders = [
        (-(2**63) + n, 2**63 - 1, *row)
        for n, row in enumerate(zip(timestamps, ["-0.05", 0, "9" * 16 + ".99", None]))
    ]
    data_dir = inputs(shop_sellers=sellers, shop_orders=orders)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        records_df = jobs.backup_and_restore_shop(spark, data_dir, output_dir)
    assert_rows(records_df, brute_force.backup_and_restore_shop(data_dir))
    assert_rows(open_shop(spark, output_dir).sellers, sellers)

    csv_rows = []
    for path in Path(output_dir, "dumps").glob("*/*/shop_sellers/*/*.txt"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            csv_rows += csv.reader(csv_file)
    assert sorted(csv_rows) == sorted(
        [str(seller_id), name or "", address or ""]
        for seller_id, name, address in sellers
    )
    jobs.backup_and_restore_shop(spark, data_dir, output_dir)
    assert Warehouse(spark, output_dir).latest().number == 1


def test_row_counts_and_checksums_need_no_extra_scans(spark, inputs, output_dir):
    lines = [(line_id, line_id // 3, 1, 1, 5) for line_id in range(1000)]
    with work_done(spark) as metrics:
        jobs.backup_and_restore_shop(spark, inputs(shop_order_lines=lines), output_dir)
    # One scan each to derive the dump name, write it and restore it, plus one per side of the comparison.
    assert metrics["rows_read"] == 5 * len(lines)


def test_manifest_and_restore_preserve_null_rows_duplicates_and_empty_tables(
    spark, inputs, output_dir
):
    sellers = [
        (None,),
        (None,),
        (1, "", None),
        (1, None, ""),
        (2, "two\nlines"),
        (2, "two\nlines"),
    ]
    data_dir = inputs(shop_sellers=sellers, shop_order_lines=[(None,), (1, 1), (1, 1)])
    expected = brute_force.backup_and_restore_shop(data_dir)
    assert_rows(jobs.backup_and_restore_shop(spark, data_dir, output_dir), expected)

    (manifest_path,) = Path(output_dir, "dumps").glob(f"*/{MANIFEST_FILE}")
    manifest_tables = json.loads(manifest_path.read_text())["tables"]
    for table in SHOP_TABLES:
        checksums = [
            crc32(record.encode()) for name, _, record in expected if name == table.name
        ]
        assert manifest_tables[table.name] == {
            "columns": table.types,
            "rows": len(checksums),
            "checksum": sum(checksums),
        }


def test_restore_recovers_data_and_types_from_dump_alone(
    spark, small_dir, dump, output_dir
):
    columns_df = jobs.restore_shop(spark, str(dump), output_dir=output_dir)
    assert_rows(
        columns_df.where("column_name = 'stock'"),
        [("shop_products", "stock", "bigint", 5)],
    )
    assert collect_rows(open_shop(spark, output_dir).customers) == collect_rows(
        open_shop(spark, small_dir).customers
    )
    with pytest.raises(FileExistsError):
        jobs.backup_shop(spark, small_dir, dump_dir=str(dump))


@pytest.mark.parametrize(
    ("file", "damage", "complaint"),
    [
        ("*/shop_orders/*/*.txt", lambda text: text[:-6], "manifest says"),
        ("*/shop_orders/*/*.txt", lambda text: text.partition("\n")[2], "'rows': 4"),
        (
            "*/shop_sellers/*/*.txt",
            lambda text: text.replace(",\n", ',""\n'),
            "manifest says",
        ),
        (MANIFEST_FILE, lambda text: text[:-20], "cannot be read"),
        (
            MANIFEST_FILE,
            lambda text: text.replace("decimal(18,2)", "double"),
            "columns",
        ),
    ],
    ids=["cut off", "record lost", "null made empty", "manifest cut off", "other type"],
)
def test_restore_rejects_corrupted_dump(
    spark, dump, output_dir, file, damage, complaint
):
    (path,) = dump.glob(file)
    path.write_text(damage(path.read_text(encoding="utf-8")), encoding="utf-8")
    with pytest.raises(InvalidDumpError, match=complaint):
        jobs.restore_shop(spark, str(dump), output_dir=output_dir)
    assert Warehouse(spark, output_dir).latest().number == 0


def test_restore_rejects_dump_without_manifest(spark, good_dump, tmp_path, output_dir):
    incomplete_dump = shutil.copytree(
        good_dump,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(f"*{MANIFEST_FILE}*"),
    )
    with pytest.raises(InvalidDumpError, match="unfinished"):
        jobs.restore_shop(spark, str(incomplete_dump), output_dir=output_dir)


def test_restore_rejects_precision_loss_even_if_checksum_matches(
    spark, dump, output_dir
):
    (path,), manifest = dump.glob("*/shop_order_lines/*/*.txt"), json.loads(
        (dump / MANIFEST_FILE).read_text()
    )
    path.write_text(path.read_text().replace("45.50", "45.505"))
    manifest["tables"]["shop_order_lines"]["checksum"] = sum(
        map(crc32, path.read_bytes().splitlines())
    )
    (dump / MANIFEST_FILE).write_text(json.dumps(manifest))
    with pytest.raises(
        PySparkException, match="malformed record of shop_order_lines with the id 6"
    ):
        jobs.restore_shop(spark, str(dump), output_dir=output_dir)
    assert Warehouse(spark, output_dir).latest().number == 0


def test_assert_shops_equal_detects_changed_value_and_extra_row(spark, small_dir):
    shop = open_shop(spark, small_dir)
    modified_shop = shop.with_tables(
        {
            SELLERS: shop.sellers.fillna(""),
            ORDERS: shop.orders.union(shop.orders.limit(1)),
        }
    )
    with pytest.raises(
        RuntimeError,
        match=r"shop_sellers differs in the row with id 3; .* shop_orders has \+1 rows",
    ):
        backup.assert_shops_equal(shop, modified_shop)


@pytest.mark.parametrize(
    ("original", "copy", "complaint"),
    [
        ([1, 1, 2], [1, 2, 2], "differs in the row with id 1"),
        ([None, 1], [2, 1], "differs in the row with id None"),
        ([None, None], [None], "has -1 rows"),
        ([], [1, 1], r"has \+2 rows"),
    ],
)
def test_assert_shops_equal_compares_rows_as_multisets(
    spark, inputs, original, copy, complaint
):
    shops = (
        open_shop(spark, inputs(shop_sellers=[(seller_id,) for seller_id in ids]))
        for ids in (original, copy)
    )
    with pytest.raises(RuntimeError, match=f"^the copy of shop_sellers {complaint}$"):
        backup.assert_shops_equal(*shops)


def test_restore_and_sample_do_not_overwrite_existing_shop(
    spark, small_dir, dump, output_dir
):
    reprice_products(spark, small_dir, output_dir)
    with pytest.raises(FileExistsError):
        jobs.restore_shop(spark, str(dump), output_dir=output_dir)
    with pytest.raises(FileExistsError):
        sample.publish_sample(open_shop(spark, small_dir), Warehouse(spark, output_dir))
    assert open_shop(spark, output_dir).orders.count() == len(SMALL_SHOP["shop_orders"])


def find_reachable_rows(data_dir, root_table, root_ids):
    """Return the rows per table reachable from ``root_ids`` by following foreign keys to children, then to parents."""
    rows = {
        table: {row["id"]: row for row in read_rows(data_dir, table)}
        for table in SHOP_TABLES
    }
    reachable = {table: set() for table in SHOP_TABLES} | {root_table: set(root_ids)}
    for fk in (fk for table in SHOP_TABLES for fk in get_incoming_foreign_keys(table)):
        reachable[fk.child] |= {
            row_id
            for row_id, row in rows[fk.child].items()
            if row[fk.column] in reachable[fk.parent]
        }
    for fk in (
        fk
        for table in (ORDER_LINES, ORDERS, PRODUCTS)
        for fk in get_outgoing_foreign_keys(table)
    ):
        reachable[fk.parent] |= {
            rows[fk.child][row_id][fk.column] for row_id in reachable[fk.child]
        } & rows[fk.parent].keys()
    return {
        table: [tuple(rows[table][row_id].values()) for row_id in reachable[table]]
        for table in SHOP_TABLES
    }


@pytest.mark.parametrize(
    ("folder", "table", "share"),
    [("sample_dir", CUSTOMERS, 0.1), ("messy_dir", SELLERS, 0.4)],
)
def test_sample_contains_exactly_the_rows_reachable_from_sampled_keys(
    spark, request, output_dir, folder, table, share
):
    data_dir = request.getfixturevalue(folder)
    sampled_keys = collect_rows(
        jobs.extract_sample_shop(
            spark, data_dir, output_dir, table=table.name, share=share
        )
    )
    expected = find_reachable_rows(
        data_dir, table, [row_id for name, row_id in sampled_keys if name == table.name]
    )
    assert all(expected.values())
    assert sampled_keys == sorted(
        (shop_table.name, row[0])
        for shop_table in SHOP_TABLES
        for row in expected[shop_table]
    )
    for shop_table in SHOP_TABLES:
        assert_rows(open_shop(spark, output_dir)[shop_table], expected[shop_table])


def test_sampling_is_uniform_nested_and_independent_of_partitioning(spark, inputs):
    ids = [*range(0, 100_000, 10), *range(2**40, 2**40 + 10_000)]
    shop = open_shop(
        spark, inputs(shop_customers=[(customer_id,) for customer_id in ids])
    )

    def sample_ids(source, **options):
        return {
            customer_id
            for (customer_id,) in collect_rows(
                sample.sample_shop(source, **options).customers, "id"
            )
        }

    default_sample = sample_ids(shop)
    assert all(
        abs(len(default_sample.intersection(half)) - 1000) < 150
        for half in (ids[:10_000], ids[10_000:])
    )
    assert (
        sample_ids(shop.with_tables({CUSTOMERS: shop.customers.repartition(7)}))
        == default_sample
    )
    assert (
        set() < sample_ids(shop, share=0.01) < default_sample
        and len(sample_ids(shop, seed=1) & default_sample) < 400
    )
