"""Test primary and foreign key validation of incoming rows against a table-by-table Python reference."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_rows
from tillwork import open_shop
from tillwork.operators.loading.admission import validate_incoming
from tillwork.plans.joins import union_all
from tillwork.schema import ORDER_LINES, ORDERS, SHOP_TABLES, get_outgoing_foreign_keys

# Rows with this id simulate records that fail type validation.
BAD_TYPE_ID = 13


def reference_outcomes(existing, incoming):
    known_ids = {table: {row["id"] for row in existing[table]} for table in SHOP_TABLES}
    for table, rows in incoming.items():
        id_counts = Counter([*known_ids[table], *(row["id"] for row in rows)])
        for row in rows:
            violations = {
                "bad_type": row["id"] == BAD_TYPE_ID,
                "null_key": row["id"] is None,
                "duplicate_key": id_counts[row["id"]] > 1,
                "missing_parent": any(
                    row[fk.column] not in known_ids[fk.parent]
                    for fk in get_outgoing_foreign_keys(table)
                ),
            }
            outcome = next(
                (reason for reason, violated in violations.items() if violated),
                "loaded",
            )
            if outcome == "loaded":
                known_ids[table].add(row["id"])
            yield table.name, row["id"], outcome


@pytest.mark.parametrize("tables", [SHOP_TABLES, (ORDERS, ORDER_LINES)])
def test_outcomes_match_reference_with_duplicate_keys_and_missing_parents(
    spark, inputs, tables
):
    rng, ids = Random(0), [None, *range(100)]

    def make_row(table):
        return {
            column: rng.choice(ids)
            for column in (
                "id",
                *(fk.column for fk in get_outgoing_foreign_keys(table)),
            )
        }

    def make_shop(rows):
        return open_shop(spark, inputs(**{table.name: rows[table] for table in rows}))

    existing = {
        table: [{"id": row_id} for row_id in rng.sample(range(100), 40)]
        for table in SHOP_TABLES
    }
    incoming = {table: [make_row(table) for _ in range(150)] for table in tables}
    batch = make_shop(incoming)
    well_typed = ~col("id").eqNullSafe(BAD_TYPE_ID)
    results = validate_incoming(
        make_shop(existing),
        {table: batch[table].withColumn("well_typed", well_typed) for table in tables},
    )

    outcomes_df = union_all(
        df.select(lit(table.name).alias("table_name"), "id", "outcome")
        for table, result in results.items()
        for df in (result.refused, result.loaded.withColumn("outcome", lit("loaded")))
    )
    expected = list(reference_outcomes(existing, incoming))
    assert {"loaded", "duplicate_key", "missing_parent"} <= {
        row[2] for row in expected if row[0] == ORDER_LINES.name
    }
    assert_rows(outcomes_df, expected)
