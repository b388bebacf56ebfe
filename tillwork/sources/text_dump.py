"""Export and import the six shop tables as portable, lossless CSV.

Nulls are written as empty fields and strings are always quoted, so an empty string is distinct from null. The
format is independent of the session's locale and time zone. A dump folder contains::

    manifest.json                                       written last; the dump is incomplete without it
    data-5f0c.../shop_orders/multiline=false/....txt    one record per line
    data-5f0c.../shop_sellers/multiline=true/....txt    records with line breaks inside quoted fields

Both kinds of file are splittable. Only multiline records need a shuffle to be reassembled.
"""

import json
from collections.abc import Mapping
from uuid import uuid4

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    rpad,
    sort_array,
    split,
    split_part,
    struct,
    substring,
    substring_index,
    when,
)

from tillwork import files
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import Sequences, RunningTotal
from tillwork.schema import INT, LONG, SHOP_TABLES, TEXT, TIME, Table
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Write, empty_dataframe

MANIFEST_FILE = "manifest.json"

_FORMAT_VERSION = "tillwork-csv-1"
# Possessive quantifiers avoid a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+),'


class InvalidDumpError(ValueError):
    """Raised when a dump is incomplete or does not match its manifest."""


def to_csv_record(types: Mapping[str, str]) -> Column:
    """Serialize the columns in ``types`` as one CSV record, without a trailing newline."""

    def format_field(name: str, dtype: str) -> Column:
        text = col(name).cast("string")
        if dtype == TEXT:
            return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        if dtype == TIME:
            # Unlike date_format, a cast does not depend on the session time zone.
            seconds, fraction = (
                split_part(text, lit("."), lit(part)) for part in (1, 2)
            )
            return concat(seconds, lit("."), rpad(fraction, 6, "0"))
        return text

    return concat_ws(
        ",", *(coalesce(format_field(*column), lit("")) for column in types.items())
    )


def write_dump(shop: Shop, folder: str) -> dict:
    """Export all tables to ``folder``, which must not already contain a complete dump, and return the manifest.

    The manifest records each table's schema, row count and checksum (the sum of its records' CRC-32 values).
    """
    spark = shop.spark
    data_folder = f"data-{uuid4().hex}"
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds a dump")
    records = {
        table: shop[table].select(
            to_csv_record(dict(shop[table].dtypes)).alias("record")
        )
        for table in SHOP_TABLES
    }
    is_multiline = col("record").contains("\n") | col("record").contains("\r")

    def write_table(table: Table) -> dict:
        observed_df = records[table].observe(
            observation := Observation(), *_checksum_aggregates()
        )
        writer = observed_df.withColumn("multiline", is_multiline).write.partitionBy(
            "multiline"
        )
        writer.text(
            f"{folder}/{data_folder}/{table.name}", compression="none", lineSep="\n"
        )
        return {
            "columns": dict(shop[table].dtypes),
            **_to_manifest_stats(observation.get),
        }

    table_metadata = {
        table.name: metadata
        for table, metadata in run_concurrently(spark, write_table, SHOP_TABLES).items()
    }
    manifest = {
        "format": _FORMAT_VERSION,
        "encoding": "UTF-8",
        "folder": data_folder,
        "tables": table_metadata,
    }
    files.create_text(
        spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest, indent=2)
    )
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read a dump's manifest and validate its format and six table schemas, allowing ``int`` widened to ``bigint``."""
    if not files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise InvalidDumpError(
            f"the dump in {folder} is unfinished: it has no manifest"
        )
    try:
        manifest = json.loads(files.read_text(spark, f"{folder}/{MANIFEST_FILE}"))
    except ValueError as error:
        raise InvalidDumpError(
            f"the manifest in {folder} cannot be read: {error}"
        ) from error
    if manifest.get("format") != _FORMAT_VERSION:
        raise InvalidDumpError(
            f"the dump in {folder} is not in the format {_FORMAT_VERSION}"
        )
    for table in SHOP_TABLES:
        columns = manifest["tables"].get(table.name, {}).get("columns", {})
        type_changes = {
            (table.types.get(name), dtype)
            for name, dtype in columns.items()
            if dtype != table.types.get(name)
        }
        if list(columns) != table.columns or type_changes - {(INT, LONG)}:
            raise InvalidDumpError(
                f"the manifest in {folder} gives {table.name} the columns {columns}"
            )
    return manifest


def read_dump(folder: str, base: Release) -> Release:
    """Return ``base`` with the dump's typed tables staged but not yet published.

    Row counts and checksums are computed during the write and must match the manifest.
    """
    spark = base.warehouse.spark
    manifest = read_manifest(spark, folder)
    data_path = f"{folder}/{manifest['folder']}"
    table_metadata = manifest["tables"]
    records = run_concurrently(
        spark,
        lambda table: _read_records(spark, f"{data_path}/{table.name}"),
        SHOP_TABLES,
    )
    observations = {table: Observation() for table in SHOP_TABLES}

    def parse_table(table: Table) -> DataFrame:
        return _parse_records(
            records[table].observe(observations[table], *_checksum_aggregates()),
            table,
            table_metadata[table.name]["columns"],
        )

    def verify_stats(table: Table, metrics: Mapping) -> None:
        actual = _to_manifest_stats(metrics)
        expected = {name: table_metadata[table.name].get(name) for name in actual}
        if actual != expected:
            raise InvalidDumpError(
                f"{table.name} in {folder} has {actual}, but the manifest says {expected}"
            )

    try:
        staged = base.warehouse.stage(
            {table.name: Write(parse_table(table)) for table in SHOP_TABLES}, base
        )
    except PySparkException:
        # A corrupt record aborts the write before the observed metrics are available, so compute them separately.
        for table in SHOP_TABLES:
            verify_stats(
                table, records[table].agg(*_checksum_aggregates()).first().asDict()
            )
        raise
    for table in SHOP_TABLES:
        verify_stats(table, observations[table].get)
    return staged


def _checksum_aggregates() -> list[Column]:
    return [
        count("*").alias("rows"),
        F.sum(crc32("record").cast("decimal(20,0)")).alias("checksum"),
    ]


def _to_manifest_stats(metrics: Mapping) -> dict[str, int]:
    """Convert the results of :func:`_checksum_aggregates` to the manifest format."""
    return {"rows": metrics["rows"], "checksum": int(metrics["checksum"] or 0)}


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    def read_lines(path: str) -> DataFrame:
        return spark.read.text(files.escape_glob(path), lineSep="\n")

    single_line_path = f"{folder}/multiline=false"
    multiline_path = f"{folder}/multiline=true"
    records = (
        read_lines(single_line_path).toDF("record")
        if files.exists(spark, single_line_path)
        else empty_dataframe(spark, "record string")
    )
    return (
        records.union(_reassemble_multiline_records(read_lines(multiline_path)))
        if files.exists(spark, multiline_path)
        else records
    )


def _reassemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble CSV records. A line starts a new record if an even number of quotes precedes it in its file."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    line_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line")
    )
    indexed_df = materialize(
        lines.select("_metadata.file_path", line_position.alias("place"), "value")
    )
    numbered_lines = (
        Sequences.of(indexed_df, "file_path", "place")
        .scan(quotes_so_far=RunningTotal(quote_count))
        .scan(number=RunningTotal(1 - (col("quotes_so_far") - quote_count) % 2))
    )
    record = concat_ws(
        "\n", sort_array(collect_list(struct("place", "value")))["value"]
    )
    return (
        numbered_lines.rows.groupBy("file_path", "number")
        .agg(record.alias("record"))
        .select("record")
    )


def _parse_records(
    records: DataFrame, table: Table, types: Mapping[str, str]
) -> DataFrame:
    """Parse CSV records into typed columns.

    A record that does not round-trip exactly fails the job, so no value is silently coerced.
    """

    def parse_field(position: int, dtype: str) -> Column:
        field = get("fields", position)
        if dtype != TEXT:
            return field.try_cast(dtype)
        return when(
            field != "",
            replace(substring(field, 2, length(field) - 2), lit('""'), lit('"')),
        )

    quoted_fields = regexp_extract_all(
        concat("record", lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    fields_df = records.withColumn(
        "fields", quoted_fields if TEXT in types.values() else split("record", ",")
    )
    typed_df = fields_df.withColumns(
        {
            name: parse_field(position, dtype)
            for position, (name, dtype) in enumerate(types.items())
        }
    )
    error_message = concat(
        lit(f"malformed record of {table.name} with the id "),
        substring_index("record", ",", 1),
    )
    checked_id = when(to_csv_record(types) == col("record"), col("id")).otherwise(
        raise_error(error_message)
    )
    return typed_df.withColumn("id", checked_id).select(*types)
