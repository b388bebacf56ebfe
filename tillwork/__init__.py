"""Load, maintain and analyse the data of an online shop with Spark."""

from tillwork.operators.loading.database import open_database
from tillwork.session import build_session
from tillwork.sources.shop import Shop, open_shop, read_table
from tillwork.sources.warehouse import Warehouse

__all__ = [
    "Shop",
    "Warehouse",
    "build_session",
    "open_database",
    "open_shop",
    "read_table",
]
