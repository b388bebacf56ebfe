"""Helpers for writing Python rows as Parquet input files for the jobs."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import INPUTS
from tillwork.schema import INT, LONG, MONEY, TEXT, TIME, Table

Row = Sequence | Mapping[str, object]

_ARROW_TYPES = {
    LONG: pa.int64(),
    INT: pa.int32(),
    TEXT: pa.string(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}
_FROM_TEXT = {MONEY: Decimal, TIME: datetime.fromisoformat}


def make_feed_row(
    seq: int, op: str | None = None, **values: object
) -> dict[str, object]:
    """Build a feed row with a default ``logged_at``. Other omitted columns are null."""
    return {"seq": seq, "logged_at": "2026-01-01", "op": op, **values}


def write_rows(path: Path, table: Table, rows: Iterable[Row]) -> None:
    """Write rows to a Parquet file using the table's schema.

    Rows are mappings, or sequences in column order that may omit trailing columns.
    Money and timestamp values may be given as strings.
    """
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [row.get(name) for row in records]
        if dtype in _FROM_TEXT:
            values = [
                None if value is None else _FROM_TEXT[dtype](str(value))
                for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {name: build_column(name, dtype) for name, dtype in table.types.items()}
        ),
        path,
    )


def append_input_file(data_dir: str | Path, table: Table, rows: Iterable[Row]) -> None:
    """Atomically add a file to a table's directory, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table.name}.parquet")
    write_rows(table_dir / "_incoming", table, rows)
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.glob('*.parquet'))):04}.parquet"
    )


def write_inputs(data_dir: Path, rows_by_table: Mapping[str, Iterable[Row]]) -> str:
    assert set(rows_by_table) <= {table.name for table in INPUTS}
    for table in INPUTS:
        append_input_file(data_dir, table, rows_by_table.get(table.name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table.name}.parquet")).to_pylist()
