"""Parse and cast raw records for ingestion, either from files or from the dump, which mixes tables and formats.

Raw rows have the dump's four columns, the target table's columns (in any type) and a ``readable`` flag.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    transform,
    trim,
    try_element_at,
    when,
)

from tillwork.functions.parsing import (
    parse_csv_fields,
    parse_json_object,
    parse_as_type,
)
from tillwork.schema import IMPORT_RECORDS, SHOP_TABLES, TEXT, Table

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def switch_on_table(build_expr: Callable[[Table], Column]) -> Column:
    """Return ``build_expr(table)`` for the table in each record's ``table_name``, or null for an unknown table."""
    return coalesce(
        *(
            when(col("table_name") == table.name, build_expr(table))
            for table in SHOP_TABLES
        )
    )


def with_parsed_fields(records: DataFrame) -> DataFrame:
    """Add ``fields``, an array of the record's raw values in table column order, with empty values as null.

    ``fields`` itself is null if the table or format is unknown or the payload cannot be parsed.
    """
    payload = col("payload")
    columns = col("_columns")
    parsed_df = records.withColumns(
        {
            "_columns": switch_on_table(lambda table: lit(table.columns)),
            "_csv": when(col("file_format") == "csv", parse_csv_fields(payload)),
            "_json": when(col("file_format") == "json", parse_json_object(payload)),
        }
    )
    fields = when(array_size("_csv") == array_size(columns), col("_csv")).when(
        col("_json").isNotNull(),
        transform(columns, lambda name: try_element_at("_json", name)),
    )
    return parsed_df.select(
        *records.columns,
        transform(fields, lambda text: when(text != "", text)).alias("fields"),
    )


def cast_records(records: DataFrame) -> DataFrame:
    """Add a ``well_typed`` flag and one struct of typed values per table, populated only for that table's records."""

    def build_typed_struct(table: Table) -> Column:
        values = (
            parse_as_type(get("fields", position), dtype).alias(name)
            for position, (name, dtype) in enumerate(table.types.items())
        )
        return when(col("table_name") == table.name, struct(*values))

    def is_well_typed(table: Table) -> Column:
        row = col(table.name)
        return least(
            *(
                get("fields", position).isNull() | row[name].isNotNull()
                for position, name in enumerate(table.columns)
            )
        )

    typed_df = with_parsed_fields(records).withColumns(
        {table.name: build_typed_struct(table) for table in SHOP_TABLES}
    )
    return typed_df.withColumn(
        "well_typed", col("fields").isNotNull() & switch_on_table(is_well_typed)
    ).drop("fields")


def extract_raw_rows(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Extract the raw rows for ``table`` from the output of :func:`with_parsed_fields`."""
    columns = {
        column: get("fields", position) for position, column in enumerate(table.columns)
    }
    table_df = parsed_df.where(col("table_name") == table.name)
    return table_df.withColumns({**columns, "readable": col("fields").isNotNull()})


def read_raw_rows(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: str,
    multiline: bool = False,
) -> DataFrame:
    """Read raw rows from CSV (with a header), JSON Lines or Parquet files.

    CSV fields may contain line breaks only with ``multiline``, which makes files unsplittable (one task per file).
    """
    metadata_cols = {
        "record_id": monotonically_increasing_id(),
        "table_name": lit(table.name),
        "file_format": lit(file_format),
    }
    if file_format == "json":
        lines = spark.read.text(path).toDF("payload").where(trim("payload") != "")
        return extract_raw_rows(
            with_parsed_fields(lines.withColumns(metadata_cols)), table
        )
    if file_format == "csv":
        string_schema = ", ".join(
            f"{column} string" for column in (*table.columns, _CORRUPT_RECORD_COLUMN)
        )
        df = spark.read.csv(
            path,
            string_schema,
            header=True,
            escape='"',
            multiLine=multiline,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
    elif file_format == "parquet":
        df = spark.read.parquet(path).select(
            *table.columns, lit(None).cast(TEXT).alias(_CORRUPT_RECORD_COLUMN)
        )
    else:
        raise ValueError(
            f"unknown format {file_format!r}; expected csv, json or parquet"
        )
    payload = coalesce(_CORRUPT_RECORD_COLUMN, to_json(struct(table.columns)))
    return df.withColumns(
        {
            **metadata_cols,
            "payload": payload,
            "readable": col(_CORRUPT_RECORD_COLUMN).isNull(),
        }
    )


def cast_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast raw rows to the table's schema. ``well_typed`` flags readable rows whose values all cast losslessly."""
    source_types = dict(raw_df.dtypes)

    def cast_column(column: str) -> Column:
        value, dtype = col(column), table.types[column]
        if source_types[column] == TEXT:
            return parse_as_type(value, dtype)
        return when(
            value.try_cast(dtype).try_cast(source_types[column]) == value,
            value.try_cast(dtype),
        )

    cast_checks = [
        col(f"_no_{column}") | col(column).isNotNull() for column in table.columns
    ]
    return (
        raw_df.withColumns(
            {f"_no_{column}": col(column).isNull() for column in table.columns}
        )
        .withColumns({column: cast_column(column) for column in table.columns})
        .select(
            *IMPORT_RECORDS.columns,
            *table.columns,
            least("readable", *cast_checks).alias("well_typed"),
        )
    )
