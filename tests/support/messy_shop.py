"""Random shop dataset with a high rate of real-world edge cases. All people and addresses are synthetic."""

import csv
import io
import json
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from tillwork import schema
from tillwork.schema import KEY_NAMES, SHOP_TABLES, Table

_TABLE_SIZES = dict(zip(SHOP_TABLES, (60, 6, 8, 40, 240, 700)))

# Month and reporting period boundaries, plus a time in the DST gap of the test time zone.
_BOUNDARY_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 1, 15),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 15),
    datetime(2025, 10, 3),
    datetime(2026, 1, 1),
]
_TEXT_VALUES = {
    "first_name": ["Ayşe", "ayşe", " Deniz", ""],
    "last_name": ["Işık", "Kaya", "  "],
    "city": [
        "İzgelkent",
        "İzgelkent",
        "IZGELKENT",
        " izgelkent",
        "İzgelkent",
        "Yeni  Köy",
        "yeni köy",
        " ",
        "",
    ],
    "address": ['Sok. 1, "Arka Kapı"\nKat 2', "Meydan", ""],
    "payment_type": ["card", "card", "Card ", "cash", ""],
    "name": [
        "Elektronik",
        "Merkez Depo",
        "elektronik",
        "Mavi Uzun Kablo 2m 🎁",
        "kablo, uzun; MAVİ 2M",
        "Kitap ",
        "",
    ],
}
_BAD_VALUES = [
    "1,5",
    "on",
    " 7",
    "1e3",
    "+3",
    "1.234",
    "99999999999999999999",
    "2025-02-30 00:00:00",
    "2025-01-01",
]


class _ShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def key(self, table: Table, range_factor: float = 1.1) -> int:
        """Return a skewed key: id 1 a third of the time, otherwise a random id up to slightly past the existing range."""
        return (
            1
            if self.random.random() < 1 / 3
            else self.random.randint(1, round(_TABLE_SIZES[table] * range_factor))
        )

    def recent(self) -> datetime:
        """Return a timestamp on a coarse grid spanning a DST transition, so ties and exact intervals are frequent."""
        offset = timedelta(
            minutes=10 * self.random.randint(0, 14),
            days=self.random.choice([0, 0, 0, 0, 3, 30]),
        )
        return (
            datetime(2026, 3, 8, 1)
            + offset
            + timedelta(microseconds=self.random.random() < 0.2)
        )

    def past(self) -> datetime:
        if self.random.random() < 0.25:
            return self.random.choice(_BOUNDARY_TIMESTAMPS)
        return datetime(2023, 11, 1) + timedelta(hours=self.random.randint(0, 790 * 24))

    def value(self, column: str, timestamp_fn: Callable[[], datetime]) -> object:
        choice = self.random.choice
        if self.random.random() < 0.06:
            return None
        for table, key_column in KEY_NAMES.items():
            if column == key_column:
                return self.key(table)
        if column == "email":
            return choice(["{}@example.com", " {}@EXAMPLE.com ", "{}"]).format(
                self.key(schema.CUSTOMERS)
            )
        if column in _TEXT_VALUES:
            return choice(_TEXT_VALUES[column])
        if column.endswith("_at"):
            return timestamp_fn()
        if column == "delta":
            return choice([-9, -3, -2, -1, 0, 1, 1, 2, 3, 7])
        if column in ("quantity", "stock"):
            return choice([-1, 0, 1, 1, 2, 3, 20, 45])
        return choice(
            [
                Decimal(0),
                Decimal("0.05"),
                Decimal(500),
                Decimal(self.random.randint(-500, 160_000)) / 100,
            ]
        )

    def row(self, columns: Sequence[str], timestamp_fn: Callable[[], datetime]) -> dict:
        return {column: self.value(column, timestamp_fn) for column in columns}

    def stored(self, table: Table) -> list[dict]:
        return [
            {"id": row_id, **self.row(table.columns[1:], self.past)}
            for row_id in range(1, _TABLE_SIZES[table] + 1)
        ]

    def entries(
        self, count: int, columns_by_op: Mapping[str | None, Sequence[str]]
    ) -> list[dict]:
        ops = self.random.choices(
            list(columns_by_op),
            [len(columns) + 0.5 for columns in columns_by_op.values()],
            k=count,
        )
        return [{"op": op, **self.row(columns_by_op[op], self.recent)} for op in ops]

    def log(self, entries: list[dict]) -> list[dict]:
        """Assign random sequence numbers, add 10% duplicate deliveries and shuffle the result."""
        seqs = self.random.sample(range(1, 10 * len(entries)), len(entries))
        rows = [
            {"seq": seq, "logged_at": self.recent(), **entry}
            for seq, entry in zip(seqs, entries)
        ]
        rows += self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def new_orders(self) -> tuple[list[dict], list[dict]]:
        """Generate order headers and lines with mostly unused ids, so that many can be placed successfully."""
        order_ids = [self.random.randint(1000, 1300) for _ in range(90)]
        header_columns = ["customer_id", "ordered_at", "payment_type"]
        line_columns = ["product_id", "quantity", "unit_price"]
        headers = [
            {
                "op": "place",
                "order_id": order_id,
                **self.row(header_columns, self.recent),
            }
            for order_id in order_ids[5:]
        ]
        lines = [
            {
                "op": "place",
                "line_id": self.random.randint(600, 4000),
                "order_id": order_id,
                **self.row(line_columns, self.recent),
            }
            for order_id in self.random.choices(order_ids, k=160)
        ]
        return headers, lines

    def record(self, record_id: int) -> tuple:
        """Generate a raw import record. Some records are deliberately corrupted."""
        table = self.random.choice(SHOP_TABLES)
        values = {
            "id": self.random.randint(_TABLE_SIZES[table] - 2, _TABLE_SIZES[table] + 90)
        }
        values |= self.row(
            table.columns[1:], lambda: self.past().replace(microsecond=0)
        )
        values = {
            name: value if isinstance(value, int | None) else str(value)
            for name, value in values.items()
        }
        if self.random.random() < 0.25:
            values[self.random.choice(table.columns)] = self.random.choice(
                [*_BAD_VALUES, None]
            )
        file_format = self.random.choice(["csv", "json"])
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(values.values())
        payload = (
            buffer.getvalue().removesuffix("\r\n")
            if file_format == "csv"
            else json.dumps({"x": 1, **values})
        )
        corrupt_payloads = [
            None,
            "",
            payload[:-2],
            payload + ",1",
            ",".join(table.columns),
        ]
        return (
            record_id,
            table.name if self.random.random() < 0.97 else "shop_coupons",
            file_format if self.random.random() < 0.97 else "xml",
            (
                payload
                if self.random.random() < 0.9
                else self.random.choice(corrupt_payloads)
            ),
        )


def messy_shop(seed: int) -> dict[str, list]:
    """Generate rows for all shop tables, feeds and import records, keyed by table name."""
    generator = _ShopGenerator(seed)
    rows = {table.name: generator.stored(table) for table in SHOP_TABLES}
    rows["shop_categories"][0]["name"], rows["shop_sellers"][0]["name"] = (
        "Elektronik",
        "Merkez Depo",
    )
    # Ensure every parent table also has unreferenced rows.
    for table in SHOP_TABLES:
        rows[table.name] += [{**row, "id": -row["id"]} for row in rows[table.name][:2]]

    order_columns = schema.ORDER_FEED.columns[3:]
    line_columns = schema.LINE_FEED.columns[3:]
    catalog_columns_by_op = {
        "upsert_category": ["category_id", "name"],
        "upsert_seller": ["seller_id", "name", "address"],
        "upsert_product": ["product_id", *schema.PRODUCTS.columns[1:]],
        "set_price": ["product_id", "price"],
        "set_category": ["product_id", "category_id"],
        "set_seller": ["product_id", "seller_id"],
        "delete_product": ["product_id"],
        "heartbeat": [],
    }
    catalog = generator.entries(200, catalog_columns_by_op)
    # Target products without sales, which can be deleted and then reinserted.
    catalog += [
        {**entry, "product_id": generator.random.choice([-1, -2, 100, 101, 102])}
        for entry in generator.entries(80, catalog_columns_by_op)
        if "product_id" in entry
    ]
    for entity in ("category", "seller"):
        catalog += [
            {"op": f"delete_{entity}", f"{entity}_id": row_id}
            for row_id in (-1, 3, 99, None)
        ]
    catalog += [{"op": "set_category", "product_id": 2, "category_id": 99}]
    headers, lines = generator.new_orders()

    def make_deletes(key_column: str, *ids: int) -> list[dict]:
        return [
            {"op": "delete", key_column: row_id} for row_id in (*ids, -1, 9999, None)
        ]

    feeds = {
        "customer_feed": generator.entries(
            110, {"upsert": schema.CUSTOMER_FEED.columns[3:], "heartbeat": []}
        )
        + make_deletes("customer_id", 5, 7, 61, 62, 63, 64),
        "catalog_feed": catalog,
        "order_feed": headers
        + generator.entries(120, {"place": order_columns, "update": order_columns})
        + make_deletes("order_id", *range(2, 240, 9), *range(1000, 1040)),
        "line_feed": lines
        + generator.entries(
            240, {"place": line_columns, "upsert": line_columns, "delete": ["line_id"]}
        ),
        "stock_movements": generator.entries(
            300, {None: schema.STOCK_MOVEMENTS.columns[2:]}
        ),
    }
    import_records = [generator.record(record_id) for record_id in range(400)]
    return {
        **rows,
        **{name: generator.log(entries) for name, entries in feeds.items()},
        "import_records": import_records,
    }
