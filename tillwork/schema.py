"""Schemas for the six shop tables and their keys, five change feeds, the report script and the raw dump."""

from collections.abc import Mapping
from dataclasses import dataclass

LONG = "bigint"
INT = "int"
TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(38,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and the Spark type of each of its columns, in order."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``column`` in every ``child`` row references the id of a ``parent`` row."""

    child: Table
    column: str
    parent: Table


def _define_table(name: str, /, **types: str) -> Table:
    return Table(name, types)


def _define_feed(name: str, /, **types: str) -> Table:
    """Define a feed with at-least-once, out-of-order delivery. Rows with the same ``seq`` are duplicates."""
    return _define_table(name, seq=LONG, logged_at=TIME, **types)


CUSTOMERS = _define_table(
    "shop_customers",
    id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    city=TEXT,
    registered_at=TIME,
)
CATEGORIES = _define_table("shop_categories", id=LONG, name=TEXT)
SELLERS = _define_table("shop_sellers", id=LONG, name=TEXT, address=TEXT)
PRODUCTS = _define_table(
    "shop_products",
    id=LONG,
    name=TEXT,
    price=MONEY,
    stock=INT,
    category_id=LONG,
    seller_id=LONG,
)
ORDERS = _define_table(
    "shop_orders",
    id=LONG,
    customer_id=LONG,
    ordered_at=TIME,
    total_amount=MONEY,
    payment_type=TEXT,
)
ORDER_LINES = _define_table(
    "shop_order_lines",
    id=LONG,
    order_id=LONG,
    product_id=LONG,
    quantity=INT,
    unit_price=MONEY,
)

# Tables in each level reference only tables in earlier levels.
DEPENDENCY_LEVELS = (
    (CUSTOMERS, CATEGORIES, SELLERS),
    (PRODUCTS, ORDERS),
    (ORDER_LINES,),
)
SHOP_TABLES = tuple(table for level in DEPENDENCY_LEVELS for table in level)

FOREIGN_KEYS = (
    ForeignKey(PRODUCTS, "category_id", CATEGORIES),
    ForeignKey(PRODUCTS, "seller_id", SELLERS),
    ForeignKey(ORDERS, "customer_id", CUSTOMERS),
    ForeignKey(ORDER_LINES, "order_id", ORDERS),
    ForeignKey(ORDER_LINES, "product_id", PRODUCTS),
)

# The column name used for each table's ``id`` in other tables and in the feeds.
KEY_NAMES = {
    CUSTOMERS: "customer_id",
    CATEGORIES: "category_id",
    SELLERS: "seller_id",
    PRODUCTS: "product_id",
    ORDERS: "order_id",
    ORDER_LINES: "line_id",
}

CUSTOMER_FEED = _define_feed(
    "customer_feed",
    op=TEXT,
    customer_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    city=TEXT,
    registered_at=TIME,
)
CATALOG_FEED = _define_feed(
    "catalog_feed",
    op=TEXT,
    product_id=LONG,
    category_id=LONG,
    seller_id=LONG,
    name=TEXT,
    address=TEXT,
    price=MONEY,
    stock=INT,
)
ORDER_FEED = _define_feed(
    "order_feed",
    op=TEXT,
    order_id=LONG,
    customer_id=LONG,
    ordered_at=TIME,
    payment_type=TEXT,
)
LINE_FEED = _define_feed(
    "line_feed",
    op=TEXT,
    line_id=LONG,
    order_id=LONG,
    product_id=LONG,
    quantity=INT,
    unit_price=MONEY,
)
STOCK_MOVEMENTS = _define_feed(
    "stock_movements", product_id=LONG, moved_at=TIME, delta=INT
)
CHANGE_FEEDS = (CUSTOMER_FEED, CATALOG_FEED, ORDER_FEED, LINE_FEED)

# The change feed for each table.
FEED_BY_TABLE = {
    CUSTOMERS: CUSTOMER_FEED,
    **dict.fromkeys((CATEGORIES, SELLERS, PRODUCTS), CATALOG_FEED),
    ORDERS: ORDER_FEED,
    ORDER_LINES: LINE_FEED,
}

# The ``op`` values for full-row upserts, partial updates and deletes.
UPSERT_OPS = {
    CUSTOMERS: ("upsert",),
    CATEGORIES: ("upsert_category",),
    SELLERS: ("upsert_seller",),
    PRODUCTS: ("upsert_product",),
    ORDERS: ("place",),
    ORDER_LINES: ("place", "upsert"),
}
PARTIAL_UPDATE_OPS = {
    PRODUCTS: ("set_price", "set_category", "set_seller"),
    ORDERS: ("update",),
}
DELETE_OP_BY_TABLE = {
    **dict.fromkeys((CUSTOMERS, ORDERS, ORDER_LINES), "delete"),
    CATEGORIES: "delete_category",
    SELLERS: "delete_seller",
    PRODUCTS: "delete_product",
}

REPORT_STATEMENTS = _define_table(
    "report_statements", statement_id=LONG, statement=TEXT
)
IMPORT_RECORDS = _define_table(
    "import_records", record_id=LONG, table_name=TEXT, file_format=TEXT, payload=TEXT
)


def get_shop_table(name: str) -> Table:
    """Look up a shop table by name, such as ``shop_orders``."""
    for table in SHOP_TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"unknown table {name!r}; expected one of {', '.join(table.name for table in SHOP_TABLES)}"
    )


def get_outgoing_foreign_keys(table: Table) -> list[ForeignKey]:
    """Return the foreign keys defined on ``table``."""
    return [key for key in FOREIGN_KEYS if key.child is table]


def get_incoming_foreign_keys(table: Table) -> list[ForeignKey]:
    """Return the foreign keys that reference ``table``."""
    return [key for key in FOREIGN_KEYS if key.parent is table]
