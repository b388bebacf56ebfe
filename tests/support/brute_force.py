"""Brute-force reference implementations of jobs that SQL cannot express. Each takes an input directory."""

import csv
import io
import json
import re
import string
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, dropwhile

import numpy as np

from tests.support.inputs import read_rows
from tillwork import schema
from tillwork.schema import (
    CUSTOMERS,
    IMPORT_RECORDS,
    LINE_FEED,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)

_TABLES = {table.name: table for table in SHOP_TABLES}
_INVALID = object()


def _parse_fields(record: dict) -> list[str | None] | None:
    table = _TABLES.get(record["table_name"])
    payload = record["payload"]
    if table is None or payload is None or record["file_format"] not in ("csv", "json"):
        return None
    try:
        if record["file_format"] == "csv":
            (values,) = csv.reader(io.StringIO(payload, newline=""), strict=True)
        else:
            values = [json.loads(payload).get(column) for column in table.columns]
    except (ValueError, AttributeError, csv.Error):
        return None
    fields = [None if value in ("", None) else str(value) for value in values]
    return fields if len(fields) == len(table.columns) else None


def _parse_value(text: str | None, kind: str) -> object:
    if text is None or kind == schema.TEXT:
        return text
    if kind == schema.MONEY:
        return (
            Decimal(text)
            if re.fullmatch(r"-?\d{1,16}(\.\d\d?)?", text, re.ASCII)
            else _INVALID
        )
    if kind == schema.TIME:
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return _INVALID
        return timestamp if str(timestamp) == text and len(text) == 19 else _INVALID
    limit = 2**63 if kind == schema.LONG else 2**31
    return (
        int(text)
        if re.fullmatch(r"-?\d+", text, re.ASCII) and -limit <= int(text) < limit
        else _INVALID
    )


def _read_typed_records(data_dir: str) -> list[tuple[dict, dict | None]]:
    typed_records = []
    for record in read_rows(data_dir, IMPORT_RECORDS):
        fields = _parse_fields(record)
        types = _TABLES[record["table_name"]].types if fields else {}
        typed_records.append(
            (
                record,
                fields
                and {
                    name: _parse_value(text, types[name])
                    for name, text in zip(types, fields)
                },
            )
        )
    return typed_records


def conform_types(data_dir: str) -> list[tuple]:
    rows = []
    for record, values in _read_typed_records(data_dir):
        for column, value in (values or {None: _INVALID}).items():
            typed_values = [
                value if isinstance(value, value_type) else None
                for value_type in (int, Decimal, datetime, str)
            ]
            rows.append(
                (record["record_id"], column, value is not _INVALID, *typed_values)
            )
    return rows


def check_primary_keys(data_dir: str) -> list[tuple]:
    existing = Counter(
        (table.name, row["id"])
        for table in SHOP_TABLES
        for row in read_rows(data_dir, table)
    )
    incoming = Counter(
        (
            record["table_name"],
            values["id"] if values and values["id"] is not _INVALID else None,
        )
        for record, values in _read_typed_records(data_dir)
        if record["table_name"] in _TABLES
    )
    return [
        (*key, count, existing[key])
        for key, count in (existing + incoming).items()
        if count > 1 or key[1] is None
    ]


def bulk_load(data_dir: str) -> list[tuple]:
    records = _read_typed_records(data_dir)
    valid_records = [
        (record, values)
        for record, values in records
        if values and _INVALID not in values.values()
    ]
    outcomes = {
        record["record_id"]: (record["table_name"], None, "bad_type")
        for record, _ in records
    }
    ids = {
        table: {row["id"] for row in read_rows(data_dir, table)}
        for table in SHOP_TABLES
    }
    for table in SHOP_TABLES:
        table_records = [
            (record, values)
            for record, values in valid_records
            if record["table_name"] == table.name
        ]
        id_counts = Counter(values["id"] for _, values in table_records) + Counter(
            ids[table]
        )
        for record, values in table_records:
            if values["id"] is None:
                outcome = "null_key"
            elif id_counts[values["id"]] > 1:
                outcome = "duplicate_key"
            elif any(
                values[fk.column] not in ids[fk.parent]
                for fk in schema.get_outgoing_foreign_keys(table)
            ):
                outcome = "missing_parent"
            else:
                outcome = "loaded"
                ids[table].add(values["id"])
            outcomes[record["record_id"]] = (table.name, values["id"], outcome)
    return [(record_id, *outcome) for record_id, outcome in outcomes.items()]


def allocate_stock(data_dir: str) -> list[tuple]:
    stock = {
        row["id"]: max(row["stock"] or 0, 0) for row in read_rows(data_dir, PRODUCTS)
    }
    rows = []
    for seq, line in sorted(
        {line["seq"]: line for line in read_rows(data_dir, LINE_FEED)}.items()
    ):
        product_id = line["product_id"]
        quantity = line["quantity"] or 0
        if line["op"] == "place" and quantity > 0 and product_id in stock:
            in_stock = quantity <= stock[product_id]
            if in_stock:
                stock[product_id] -= quantity
            rows.append(
                (
                    seq,
                    line["order_id"],
                    product_id,
                    quantity,
                    in_stock,
                    stock[product_id],
                )
            )
    return rows


def fold_text(text: str) -> str:
    base_chars = [
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.category(char).startswith("M")
    ]
    return "".join(
        char.lower() if char in string.ascii_uppercase else char for char in base_chars
    ).replace("ı", "i")


def similar_product_listings(data_dir: str) -> list[tuple]:
    products = read_rows(data_dir, PRODUCTS)
    tokens = {
        row["id"]: set(re.findall("[a-z0-9]+", fold_text(row["name"] or "")))
        for row in products
    }
    return [
        (a, b, len(tokens[a] & tokens[b]) / len(tokens[a] | tokens[b]))
        for a, b in combinations(
            sorted(product_id for product_id in tokens if len(tokens[product_id]) >= 3),
            2,
        )
        if 5 * len(tokens[a] & tokens[b]) >= 4 * len(tokens[a] | tokens[b])
    ]


def _read_baskets(data_dir: str) -> dict[int, set[int]]:
    baskets = defaultdict(set)
    for line in read_rows(data_dir, ORDER_LINES):
        if line["order_id"] is not None and line["product_id"] is not None:
            baskets[line["order_id"]].add(line["product_id"])
    return baskets


def frequent_product_sets(data_dir: str) -> list[tuple]:
    baskets = list(_read_baskets(data_dir).values())
    min_support = max(5, len(baskets) / 2000)
    rows = []

    def extend_itemset(itemset: list[int], matching_baskets: list[set[int]]) -> None:
        if len(itemset) > 1:
            rows.append(
                (",".join(map(str, itemset)), len(itemset), len(matching_baskets))
            )
        for product, count in Counter(
            item for basket in matching_baskets for item in basket
        ).items():
            if count >= min_support and all(product > item for item in itemset):
                extend_itemset(
                    [*itemset, product],
                    [basket for basket in matching_baskets if product in basket],
                )

    extend_itemset([], baskets)
    return rows


def pair_counts(data_dir: str, min_orders: int) -> dict[tuple[int, int], int]:
    pairs = Counter(
        pair
        for basket in _read_baskets(data_dir).values()
        for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in pairs.items() if count >= min_orders}


def product_centrality(data_dir: str) -> list[tuple]:
    """Compute PageRank by solving the linear system directly."""
    edges = pair_counts(data_dir, 2)
    index = {
        product: i
        for i, product in enumerate({vertex for pair in edges for vertex in pair})
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), weight in edges.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(index), 0.15),
    )
    return [
        (product, np.count_nonzero(weights[row]), float(scores[row]))
        for product, row in index.items()
    ]


class Replay:
    """In-memory database that applies upserts and order placements one feed entry at a time."""

    def __init__(self, data_dir: str):
        self.tables = {
            table: {row["id"]: row for row in read_rows(data_dir, table)}
            for table in SHOP_TABLES
        }
        self.journal, self._applied = {}, {}

    def take(self, data_dir: str) -> "Replay":
        feed_entries = [
            (entry["logged_at"].date().replace(day=1), table_index, entry["seq"], entry)
            for table_index, table in enumerate(SHOP_TABLES)
            for entry in read_rows(data_dir, schema.FEED_BY_TABLE[table])
            if entry["op"] in schema.UPSERT_OPS[table]
        ]
        affected_order_ids = set()
        for month, table_index, seq, entry in sorted(
            feed_entries, key=lambda item: item[:3]
        ):
            table = SHOP_TABLES[table_index]
            if (table, seq) not in self.journal:
                key = entry[schema.KEY_NAMES[table]]
                self.journal[table, seq] = (
                    table.name,
                    seq,
                    key,
                    month,
                    self._apply(table, key, entry, affected_order_ids),
                )
        totals = Counter()
        for line in self.tables[ORDER_LINES].values():
            totals[line["order_id"]] += (line["quantity"] or 0) * (
                line["unit_price"] or 0
            )
        for order_id in affected_order_ids & self.tables[ORDERS].keys():
            self.tables[ORDERS][order_id]["total_amount"] = totals[order_id]
        return self

    def rows(self, table: schema.Table) -> list[tuple]:
        return [
            tuple(row[column] for column in table.columns)
            for row in self.tables[table].values()
        ]

    def _apply(
        self, table: schema.Table, key: int | None, entry: dict, affected_order_ids: set
    ) -> str:
        existing = self.tables[table].get(key)
        if key is None:
            return "null_key"
        if existing and entry["op"] == "place":
            return "duplicate_key"
        if self._applied.get((table, key), entry["seq"]) > entry["seq"]:
            return "stale"
        if any(
            entry[fk.column] not in self.tables[fk.parent]
            for fk in schema.get_outgoing_foreign_keys(table)
        ):
            return "missing_parent"
        row = self.tables[table][key] = {**entry, "id": key}
        self._applied[table, key] = entry["seq"]
        if table is CUSTOMERS and existing:
            row["registered_at"] = existing["registered_at"] or row["registered_at"]
        if table is ORDER_LINES and row["unit_price"] is None:
            row["unit_price"] = self.tables[PRODUCTS][row["product_id"]]["price"]
        if table in (ORDERS, ORDER_LINES):
            affected_order_ids |= {row["order_id"], existing and existing["order_id"]}
        return "updated" if existing else "inserted"


def advance_shop_database(data_dir: str) -> list[tuple]:
    return list(Replay(data_dir).take(data_dir).journal.values())


def backup_and_restore_shop(data_dir: str) -> list[tuple]:
    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return "" if value is None else str(value)

    rows = ((table, row) for table in SHOP_TABLES for row in read_rows(data_dir, table))
    return [
        (table.name, row["id"], ",".join(map(format_field, row.values())))
        for table, row in rows
    ]


def edit_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance, or an arbitrary value above ``max_distance`` if it exceeds that limit."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right:
        return len(left + right)
    if max_distance == 0 or abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    return 1 + min(
        edit_distance(left[a:], right[b:], max_distance - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def search_customers_with_typos(data_dir: str) -> list[tuple]:
    def normalize_name(row: dict) -> str:
        full_name = unicodedata.normalize(
            "NFC", f"{row['first_name'] or ''} {row['last_name'] or ''}"
        )
        normalized = (
            " ".join(filter(None, full_name.split(" ")))
            .replace("I", "ı")
            .replace("İ", "i")
        )
        return re.sub("[A-ZÇĞÖŞÜ]", lambda match: match[0].lower(), normalized)

    def turkish_sort_key(text: str) -> list[tuple]:
        return [("abcçdefgğhıijklmnoöpqrsştuüvwxyz".find(char), char) for char in text]

    ids_by_name, results = defaultdict(list), []
    for row in read_rows(data_dir, CUSTOMERS):
        ids_by_name[normalize_name(row)].append(row["id"])
    for query in {
        normalize_name(row)
        for row in read_rows(data_dir, schema.CUSTOMER_FEED)
        if row["op"] == "upsert"
    } - {""}:
        distances = {
            name: edit_distance(query, name, 2) for name in ids_by_name if name
        }
        matches = sorted(
            (distance, turkish_sort_key(name), name)
            for name, distance in distances.items()
            if distance <= 2
        )
        for rank, (distance, _, name) in enumerate(matches, 1):
            results.append(
                (
                    query,
                    name,
                    distance,
                    len(ids_by_name[name]),
                    min(ids_by_name[name]),
                    rank,
                )
            )
    return results


def frequent_purchase_sequences(data_dir: str, min_customers: int = 30) -> list[tuple]:
    orders = {row["id"]: row for row in read_rows(data_dir, ORDERS)}
    baskets = defaultdict(lambda: defaultdict(set))
    for line in read_rows(data_dir, ORDER_LINES):
        order = orders.get(line["order_id"])
        if order and None not in (
            line["product_id"],
            order["customer_id"],
            order["ordered_at"],
        ):
            baskets[order["customer_id"]][order["ordered_at"]].add(line["product_id"])
    min_support = max(min_customers, len(baskets) / 200)
    results = []

    def extend_pattern(
        prefix: list[list[int]],
        itemset: list[int],
        suffixes: list[list[set]],
        prefix_support: int,
    ) -> None:
        """Extend ``itemset`` recursively. ``suffixes`` holds each matching customer's baskets after ``prefix``."""
        matching = (
            [basket for basket in suffix if basket.issuperset(itemset)]
            for suffix in suffixes
        )
        for product, count in Counter(
            product for history in matching for product in set().union(*history)
        ).items():
            if count >= min_support and product > max(itemset, default=product - 1):
                pattern = [*prefix, [*itemset, product]]
                if prefix:
                    results.append(
                        (
                            ">".join(",".join(map(str, ids)) for ids in pattern),
                            len(pattern),
                            count,
                            count / prefix_support,
                        )
                    )
                tails = (
                    list(
                        dropwhile(
                            lambda basket: not basket.issuperset(pattern[-1]), suffix
                        )
                    )
                    for suffix in suffixes
                )
                projected = list(filter(None, tails))
                extend_pattern(prefix, pattern[-1], projected, prefix_support)
                extend_pattern(pattern, [], [suffix[1:] for suffix in projected], count)

    extend_pattern(
        [],
        [],
        [[history[time] for time in sorted(history)] for history in baskets.values()],
        len(baskets),
    )
    return results


def settle_seller_accounts(data_dir: str) -> list[tuple]:
    seller_ids = {row["id"] for row in read_rows(data_dir, schema.SELLERS)}
    seller_by_product = {
        row["id"]: row["seller_id"]
        for row in read_rows(data_dir, PRODUCTS)
        if row["seller_id"] in seller_ids
    }
    weights_by_order = defaultdict(Counter)
    statements = defaultdict(Counter)
    for line in read_rows(data_dir, ORDER_LINES):
        if (
            weight := (line["quantity"] or 0) * int((line["unit_price"] or 0) * 100)
        ) > 0:
            weights_by_order[line["order_id"]][
                seller_by_product.get(line["product_id"])
            ] += weight
    for order in read_rows(data_dir, ORDERS):
        cents, weights = (
            int((order["total_amount"] or 0) * 100),
            weights_by_order[order["id"]],
        )
        exact_shares = {
            seller: Fraction(abs(cents) * weight, weights.total())
            for seller, weight in weights.items()
        }
        exact_shares = exact_shares or {None: abs(cents)}
        remainder = abs(cents) - sum(map(int, exact_shares.values()))
        month = order["ordered_at"] and order["ordered_at"].date().replace(day=1)
        for rank, seller in enumerate(
            sorted(exact_shares, key=lambda s: (-(exact_shares[s] % 1), s is None, s))
        ):
            share = (int(exact_shares[seller]) + (rank < remainder)) * (
                -1 if cents < 0 else 1
            )
            statements[seller, month].update(
                orders=1, goods=weights[seller], settled=share
            )
    return [
        (
            *key,
            totals["orders"],
            Decimal(f"{totals['goods']}e-2"),
            Decimal(f"{totals['settled']}e-2"),
        )
        for key, totals in statements.items()
    ]
