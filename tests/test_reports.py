"""Tests for reports and searches against hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_rows, query, collect_rows
from tillwork import Warehouse
from tillwork.operators.browsing import jobs as browsing
from tillwork.operators.customers import jobs as customers
from tillwork.operators.inventory import jobs as inventory
from tillwork.operators.quality import jobs as quality
from tillwork.operators.reports import jobs as reports
from tillwork.operators.reports.adhoc import parse_named_statements


def test_best_sellers_distinguish_duplicate_names_and_break_ties_by_id(
    spark, small_dir
):
    expected = [
        (2, "Kablo", 3, 1),
        (3, "Roman", 3, 2),
        (1, "Kulaklık", 2, 3),
        (4, "Kablo", 2, 4),
    ]
    assert [
        tuple(row) for row in reports.best_selling_products(spark, small_dir).collect()
    ] == expected


@pytest.mark.parametrize(
    ("k", "with_ties", "places"),
    [
        (1, False, [(2, 1)]),
        (1, True, [(2, 1), (3, 1)]),
        (3, True, [(1, 3), (2, 1), (3, 1), (4, 3)]),
    ],
)
def test_best_sellers_handle_ties_at_top_k_cutoff(
    spark, small_dir, k, with_ties, places
):
    result_df = reports.best_selling_products(
        spark, small_dir, k=k, with_ties=with_ties
    )
    assert collect_rows(result_df, "product_id", "place") == places


def test_top_customers_exclude_customers_without_orders(spark, small_dir):
    expected = [
        (1, "Ayşe", "Yılmaz", 2, 1),
        (2, "Mehmet", "Kaya", 2, 2),
        (3, "Ayşe", "Yılmaz", 1, 3),
    ]
    assert_rows(reports.top_customers_by_orders(spark, small_dir), expected)


def test_category_sales_use_line_prices_and_include_empty_categories(spark, small_dir):
    expected = [
        (1, "Elektronik", 7, 1191),
        (2, "Kitap", 3, 240),
        (3, "Giyim", 0, 0),
        (4, "Oyuncak", 0, 0),
    ]
    assert_rows(reports.sales_by_category(spark, small_dir), expected)


def test_monthly_order_counts_respect_month_and_year_boundaries(spark, small_dir):
    expected = [
        (date(2024, 1, 1), 2),
        (date(2024, 2, 1), 1),
        (date(2024, 4, 1), 1),
        (date(2025, 1, 1), 1),
    ]
    assert_rows(reports.monthly_order_counts(spark, small_dir), expected)


def test_reconciliation_reports_only_mismatched_totals(spark, small_dir):
    assert_rows(quality.reconcile_order_totals(spark, small_dir), [(4, 499, 500, -1)])


def test_revenue_is_exact_at_max_decimal_and_int_values(spark, inputs):
    price = Decimal("9999999999999999.99")
    quantity = 2**31 - 1
    data_dir = inputs(
        shop_categories=[(1, "Gold")],
        shop_products=[(1, "Bar", None, None, 1)],
        shop_order_lines=[(1, 1, 1, quantity, price), (2, 1, 1, quantity, price)],
    )
    assert_rows(
        reports.sales_by_category(spark, data_dir),
        [(1, "Gold", 2 * quantity, 2 * quantity * price)],
    )


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark, inputs):
    revenues = {1: 80, 2: 15, 3: 5, 4: -1}
    data_dir = inputs(
        shop_products=[(product_id,) for product_id in revenues],
        shop_order_lines=[
            (product_id, 1, product_id, 1, revenue)
            for product_id, revenue in revenues.items()
        ],
    )
    expected = [
        (1, 80, 1, 80, "A"),
        (2, 15, 2, 95, "B"),
        (3, 5, 3, 100, "C"),
        (4, -1, None, None, "C"),
    ]
    assert_rows(reports.product_abc_classes(spark, data_dir), expected)


def test_filters_set_to_none_are_ignored(spark, small_dir):
    result_df = browsing.find_customers(
        spark, small_dir, city=None, start="2023-12-01", end=None
    )
    assert collect_rows(result_df, "id", "full_name") == [
        (3, "Ayşe Yılmaz"),
        (4, "Deniz Işık"),
    ]
    unset_filters = dict.fromkeys(["category", "min_price", "max_price", "max_stock"])
    assert collect_rows(
        browsing.find_products(spark, small_dir, seller="Satıcı B", **unset_filters),
        "id",
    ) == [(3,), (4,)]
    assert collect_rows(
        customers.customers_without_orders(spark, small_dir, start=None, end=None), "id"
    ) == [(4,)]
    assert collect_rows(
        inventory.unsold_products(spark, small_dir, start=None, end=None), "id"
    ) == [(5,)]


def test_scan_table_lists_available_tables_on_unknown_name(spark, small_dir):
    assert collect_rows(
        browsing.scan_table(spark, small_dir, table="shop_sellers", columns=["id"])
    ) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError, match="shop_order_lines"):
        browsing.scan_table(spark, small_dir, table="lines")


def test_script_parser_ignores_semicolons_in_quotes_and_comments():
    script = "-- name: first\nSELECT ';', 'it\\'s;' AS `a;b` /* ; */; -- it's; fine\nSELECT 2;\n-- the end;\n"
    assert parse_named_statements(script) == {
        "first": "-- name: first\nSELECT ';', 'it\\'s;' AS `a;b` /* ; */",
        "statement_2": "-- it's; fine\nSELECT 2",
    }
    with pytest.raises(ValueError, match="twice"):
        parse_named_statements("-- name: twice\nSELECT 1;\n-- name: twice\nSELECT 2")


def test_adhoc_results_are_written(spark, small_dir, output_dir, tmp_path):
    script = tmp_path / "mine.sql"
    script.write_text(
        "-- name: local\nSELECT id FROM shop_customers WHERE city = 'Çorum' -- one\n",
        encoding="utf-8",
    )
    summary_df = reports.run_adhoc_reports(
        spark, small_dir, output_dir, sql_file=str(script)
    )
    assert_rows(summary_df, [("local", "id", 1, None)])
    assert_rows(Warehouse(spark, output_dir).latest().read("report_local"), [(3,)])


def test_duplicate_column_names_get_numeric_suffixes(spark, small_dir, tmp_path):
    script = tmp_path / "mine.sql"
    script.write_text(
        "SELECT p.name, c.name, 1 AS NAME FROM shop_products p JOIN shop_categories c USING (id)"
    )
    summary_df = reports.run_adhoc_reports(spark, small_dir, sql_file=str(script))
    assert_rows(summary_df, [("statement_1", "name, name_2, NAME_3", 4, None)])


def test_example_script_matches_built_in_reports(spark, messy_dir, output_dir):
    reports.run_adhoc_reports(spark, messy_dir, output_dir)
    for job in (
        reports.best_selling_products,
        reports.top_customers_by_orders,
        reports.monthly_order_counts,
    ):
        report_df = Warehouse(spark, output_dir).latest().read(f"report_{job.__name__}")
        assert collect_rows(report_df) == collect_rows(
            job(spark, messy_dir), *report_df.columns
        )


@pytest.mark.parametrize(
    "statement", ["DROP VIEW shop_orders", "SELECT no_such_column FROM shop_orders"]
)
def test_strict_mode_publishes_nothing_on_invalid_statement(
    spark, small_dir, output_dir, tmp_path, statement
):
    script = tmp_path / "mine.sql"
    script.write_text(f"SELECT id FROM shop_orders; {statement}")
    with pytest.raises(AnalysisException):
        reports.run_adhoc_reports(
            spark, small_dir, output_dir, sql_file=str(script), strict=True
        )
    assert Warehouse(spark, output_dir).latest().number == 0


def test_each_user_statement_produces_result_or_rejection_reason(
    spark, sample_dir, output_dir
):
    errors = {
        row.report: row.refused
        for row in reports.run_adhoc_reports(spark, sample_dir, output_dir).collect()
    }
    statements = query(
        sample_dir,
        f"FROM '{sample_dir}/report_statements.parquet' ORDER BY statement_id",
    )
    release = Warehouse(spark, output_dir).latest()
    for number, (_, statement) in enumerate(statements, 1):
        is_invalid = any(
            part in statement
            for part in ("DELETE FROM", "INSERT INTO", "country", "total_amount FROM")
        )
        assert bool(errors.pop(f"statement_{number}")) == is_invalid
        if not is_invalid:
            assert_rows(
                release.read(f"report_statement_{number}"), query(sample_dir, statement)
            )
    assert not errors


def test_runtime_error_does_not_block_other_statements(spark, small_dir, tmp_path):
    script = tmp_path / "mine.sql"
    script.write_text(
        "SELECT price / stock FROM shop_products; SELECT id FROM shop_sellers"
    )
    failed, succeeded = collect_rows(
        reports.run_adhoc_reports(spark, small_dir, sql_file=str(script))
    )
    assert "DIVIDE_BY_ZERO" in failed[3] and succeeded == ("statement_2", "id", 3, None)
