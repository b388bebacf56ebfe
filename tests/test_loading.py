"""Tests for table creation and raw record ingestion. The malformed records are intentional."""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.inputs import make_feed_row
from tests.support.small_shop import SMALL_SHOP
from tillwork import Shop, Warehouse, open_shop
from tillwork.operators.loading import database, jobs, setup
from tillwork.operators.maintenance.jobs import place_orders
from tillwork.operators.quality.jobs import check_primary_keys, conform_types
from tillwork.schema import SHOP_TABLES


def make_import_records(*records):
    return [(record_id, *record) for record_id, record in enumerate(records)]


def test_type_casting_requires_exact_format(spark, inputs):
    cases = {
        ("shop_products", "id"): {
            "-007": -7,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "+1": None,
            "1\n": None,
        },
        ("shop_products", "stock"): {
            str(-(2**31)): -(2**31),
            str(2**31): None,
            " 1": None,
            "1.0": None,
            "١": None,
        },
        ("shop_products", "price"): {
            "-0.5": Decimal("-0.50"),
            "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
            **dict.fromkeys(["0" * 17, "1.005", "1,50", ".5", "5.", "1e2"]),
        },
        ("shop_orders", "ordered_at"): {
            "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
            "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
            **dict.fromkeys(
                ["2025-02-29 00:00:00", "2025-01-01 24:00:00", "2025-01-01 23:59:60"]
            ),
            **dict.fromkeys(
                ["2025-01-01T00:00:00", "2025-1-1 00:00:00", "2025-01-01 00:00:00.5"]
            ),
        },
    }
    flat_cases = [
        (*table_column, text, value)
        for table_column, values in cases.items()
        for text, value in values.items()
    ]
    records = make_import_records(
        *(
            (table, "json", json.dumps({column: text}))
            for table, column, text, _ in flat_cases
        )
    )
    result = {
        row[:2]: row[2:]
        for row in collect_rows(conform_types(spark, inputs(import_records=records)))
    }
    for record_id, (_, column, text, value) in enumerate(flat_cases):
        is_valid, *values = result[record_id, column]
        assert (
            is_valid,
            next((parsed for parsed in values if parsed is not None), None),
        ) == (value is not None, value), text


def test_payload_syntax(spark, inputs):
    long_text = 'a""\n,' * 20_000
    valid_payloads = {
        ("csv", '1," a, ""b""\r\nc ",'): [' a, "b"\r\nc ', None],
        ("csv", '"1","", x\\'): [None, " x\\"],
        ("csv", f'1,"{long_text}",15" wide'): [
            long_text.replace('""', '"'),
            '15" wide',
        ],
        ("json", ' {"address": 12, "extra": [{}], "name": "\\u0130"} '): ["İ", "12"],
        ("json", '{"Name": "x", "address": ""}'): [None, None],
    }
    malformed_payloads = [
        *(("csv", text) for text in [None, "", "1,a", "1,a,b,c", '1,"a,b', '1,"a"b,c']),
        *(
            ("json", text)
            for text in [
                None,
                "",
                "null",
                "[{}]",
                '{"id": 1',
                '{"id": 1} x',
                "{},{}",
                "{'id': 1}",
            ]
        ),
        ("xml", "1,a,b"),
    ]
    records = make_import_records(
        *(
            ("shop_sellers", *record)
            for record in [*valid_payloads, *malformed_payloads]
        )
    )
    rows = collect_rows(
        conform_types(spark, inputs(import_records=records)),
        "record_id",
        "column_name",
        "text_value",
    )
    text_values = {(record_id, column): text for record_id, column, text in rows}
    for record_id, expected in enumerate(valid_payloads.values()):
        assert [
            text_values[record_id, "name"],
            text_values[record_id, "address"],
        ] == expected
    assert [key for key in text_values if key[0] >= len(valid_payloads)] == [
        (record[0], None) for record in records[len(valid_payloads) :]
    ]


def test_json_with_unmatched_bracket_is_malformed_in_load_and_quality_jobs(
    spark, inputs
):
    payloads = [
        '{"id":1}]',
        '{"id":1}] junk',
        '{"id":77},{}]',
        '{"id":78,"name":"a]b","other":[1]}',
    ]
    data_dir = inputs(
        **SMALL_SHOP,
        import_records=make_import_records(
            *(("shop_categories", "json", payload) for payload in payloads)
        ),
    )
    assert collect_rows(jobs.bulk_load(spark, data_dir), "id", "outcome") == [
        *[(None, "bad_type")] * 3,
        (78, "loaded"),
    ]
    conformed = collect_rows(conform_types(spark, data_dir), "fits", "text_value")
    assert conformed == [*[(False, None)] * 3, (True, None), (True, "a]b")]
    assert collect_rows(check_primary_keys(spark, data_dir), "id") == [(None,)]


def test_child_records_may_precede_parents_and_rejections_cascade(
    spark, inputs, output_dir
):
    records = make_import_records(
        ("shop_order_lines", "csv", "10,10,1,2,5"),
        ("shop_order_lines", "csv", "11,11,1,2,5"),
        ("shop_orders", "csv", "10,10,,1.00,"),
        ("shop_orders", "csv", "11,11,,,"),
        ("shop_customers", "json", '{"id": 10}'),
        ("shop_customers", "json", '{"id": 10, "registered_at": "soon"}'),
        *[("shop_customers", "json", '{"id": 11}')] * 2,
    )
    report_df = jobs.bulk_load(
        spark, inputs(**SMALL_SHOP, import_records=records), output_dir
    )
    outcomes = [
        outcome for _, outcome in collect_rows(report_df, "record_id", "outcome")
    ]
    assert outcomes == [
        *["loaded", "missing_parent"] * 2,
        "loaded",
        "bad_type",
        "duplicate_key",
        "duplicate_key",
    ]
    assert_rows(
        open_shop(spark, output_dir).orders.where("id > 5"), [(10, 10, None, 1, None)]
    )
    rejects_df = (
        Warehouse(spark, output_dir)
        .latest()
        .read("rejects")
        .where("reason = 'bad_type'")
    )
    assert json.loads(rejects_df.first().record)["payload"] == records[5][3]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_load_file_applies_same_validation_to_all_formats(
    spark, small_dir, output_dir, tmp_path, file_format
):
    columns = {
        "id": [6, 7, 1, 8],
        "name": ['Top, "büyük"\nmavi', "b", "c", "d"],
        "price": [1.5, 1.005, 1.0, 1.0],
        "stock": [None, 1, 1, 1],
        "category_id": [1, 1, 1, 99],
        "seller_id": [1, 1, 1, 1],
    }
    path = tmp_path / "products"
    arrow_table = pa.table(columns)
    if file_format == "csv":
        arrow_table.to_pandas(integer_object_nulls=True).to_csv(path, index=False)
    elif file_format == "json":
        path.write_text("\n".join(map(json.dumps, arrow_table.to_pylist())))
    else:
        pq.write_table(arrow_table, path)

    for _ in range(2):
        report_df = jobs.load_file(
            spark,
            small_dir,
            output_dir,
            table="shop_products",
            path=str(path),
            file_format=file_format,
            multiline=True,
        )
        expected = [
            (None, "bad_type"),
            (1, "duplicate_key"),
            (6, "loaded"),
            (8, "missing_parent"),
        ]
        assert collect_rows(report_df, "id", "outcome") == expected
    assert_rows(
        open_shop(spark, output_dir).products.where("id > 5"),
        [(6, columns["name"][0], 1.5, None, 1, 1)],
    )


def test_rejects_csv_rows_with_wrong_field_count(spark, small_dir, tmp_path):
    path = tmp_path / "categories.csv"
    path.write_text("id,name\n5,Spor\n6\n7,a,b\n")
    report_df = jobs.load_file(
        spark, small_dir, table="shop_categories", path=str(path)
    )
    assert collect_rows(report_df, "id", "outcome") == [
        (None, "bad_type"),
        (None, "bad_type"),
        (5, "loaded"),
    ]


def test_setup_enforces_primary_keys(spark, inputs, output_dir):
    sellers = [*SMALL_SHOP["shop_sellers"], (2, "Again"), (None, "Nameless")]
    jobs.setup_shop_and_report(
        spark, inputs(**{**SMALL_SHOP, "shop_sellers": sellers}), output_dir
    )
    assert collect_rows(
        Warehouse(spark, output_dir).latest().read("rejects"),
        "table_name",
        "id",
        "reason",
    ) == [
        *[("shop_order_lines", line_id, "missing_parent") for line_id in (3, 4, 6)],
        *[("shop_products", product_id, "missing_parent") for product_id in (3, 4)],
        ("shop_sellers", None, "null_key"),
        *[("shop_sellers", 2, "duplicate_key")] * 2,
    ]


def test_setup_resumes_after_load_and_later_changes_preserve_partitioning(
    spark, inputs, output_dir, monkeypatch
):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    new_order = make_feed_row(
        1, "place", order_id=6, customer_id=4, ordered_at="2026-01-02"
    )
    data_dir = inputs(**SMALL_SHOP, order_feed=[new_order])
    warehouse = Warehouse(spark, output_dir)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(setup, "REPORTS", [raise_interrupt])
        jobs.setup_shop_and_report(spark, data_dir, output_dir)
    initial_folders = warehouse.latest().tables["shop_orders"].folders

    summary_df = jobs.setup_shop_and_report(spark, data_dir, output_dir)
    assert dict(
        collect_rows(summary_df.where("section = 'loaded'"), "label", "figure")
    ) == {name: len(rows) for name, rows in SMALL_SHOP.items()}

    place_orders(spark, data_dir, output_dir)
    *existing_folders, new_folder = warehouse.latest().tables["shop_orders"].folders
    assert existing_folders == initial_folders and new_folder.endswith(
        "order_month=2026-01-01"
    )
    assert open_shop(spark, output_dir).orders.count() == 6


def test_setup_identifies_input_by_row_content(spark, inputs, output_dir):
    rows = {
        **SMALL_SHOP,
        "shop_sellers": [*SMALL_SHOP["shop_sellers"], (None, "Refused")],
    }
    initial_rows = collect_rows(
        jobs.setup_shop_and_report(spark, inputs(**rows), output_dir)
    )
    assert (
        collect_rows(jobs.setup_shop_and_report(spark, inputs(**rows), output_dir))
        == initial_rows
    )
    with pytest.raises(FileExistsError, match="other input"):
        jobs.setup_shop_and_report(spark, inputs(**SMALL_SHOP), output_dir)


def test_setup_does_not_overwrite_tables_written_by_other_jobs(
    spark, small_dir, output_dir
):
    place_orders(spark, small_dir, output_dir)
    with pytest.raises(FileExistsError, match="already holds"):
        jobs.setup_shop_and_report(spark, small_dir, output_dir)


def test_created_tables_match_declared_schema_and_input_rows(
    spark, small_dir, output_dir
):
    expected = [
        (
            table.name,
            column,
            data_type,
            sum(row[position] is not None for row in SMALL_SHOP[table.name]),
        )
        for table in SHOP_TABLES
        for position, (column, data_type) in enumerate(table.types.items())
    ]
    for _ in range(2):
        assert_rows(
            jobs.create_tables(spark, small_dir, output_dir, name="filled_shop"),
            expected,
        )
    assert_rows(
        spark.sql("SELECT name FROM filled_shop.shop_categories WHERE id = 2"),
        [("Kitap",)],
    )


def test_tables_are_reregistered_after_drop_from_catalog(spark, small_dir, output_dir):
    databases_before = set(collect_rows(spark.sql("SHOW DATABASES")))
    initial_rows = collect_rows(jobs.create_tables(spark, small_dir, output_dir))
    ((database_name,),) = (
        set(collect_rows(spark.sql("SHOW DATABASES"))) - databases_before
    )
    spark.sql(f"DROP DATABASE {database_name} CASCADE")
    assert (
        collect_rows(jobs.create_tables(spark, small_dir, output_dir)) == initial_rows
    )
    assert (
        spark.table(f"{database_name}.shop_orders").count() == 5
        and Warehouse(spark, output_dir).latest().number == 1
    )


def test_tables_can_be_created_empty(spark, output_dir):
    columns_df = database.describe_columns(
        database.create_tables(Shop.empty(spark), "new_shop", output_dir)
    )
    assert collect_rows(columns_df, "value_count") == [(0,)] * 27
