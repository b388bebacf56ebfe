"""Register fully written Parquet folders in the Spark catalog. Later sessions can register them again."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwork import files
from tillwork.sources.versions import short_hash


def register(
    spark: SparkSession,
    name: str,
    schema: StructType,
    base_path: str,
    folder: str,
    bucket_clause: str = "",
) -> DataFrame:
    """Register ``folder`` as the external table ``name``, with bucketing declared by the SQL ``bucket_clause``.

    An existing table is replaced only if it is an external table under ``base_path``. Its files are not deleted.
    """
    if spark.catalog.tableExists(name):
        describe_rows = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [name]
        ).collect()
        metadata = {row.col_name: row.data_type for row in describe_rows}
        if metadata.get("Type") != "EXTERNAL" or not _normalize_location(
            metadata["Location"]
        ).startswith(f"{_normalize_location(base_path)}/"):
            raise FileExistsError(
                f"the catalog has a table {name} that does not belong to {base_path}"
            )
        spark.sql("DROP TABLE IDENTIFIER(?)", [name])
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IDENTIFIER(?) ({columns_ddl}) USING parquet {bucket_clause} LOCATION ?",
        [name, folder],
    )
    return spark.table(name)


def check_view_name(spark: SparkSession, name: str, base_path: str) -> None:
    """Raise unless ``name`` has the form ``database.table`` and is either unused or registered for ``base_path``."""
    if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a database and a table name of letters, digits and underscores"
        )
    if spark.catalog.tableExists(name):
        owner_hash = spark.sql(f"SHOW TBLPROPERTIES {name} ('tillwork.home')").first()[
            "value"
        ]
        if owner_hash != short_hash(base_path):
            raise FileExistsError(
                f"the catalog has a table {name} that does not belong to {base_path}"
            )


def register_view(
    spark: SparkSession,
    name: str,
    schema: StructType,
    base_path: str,
    folders: Sequence[str],
) -> None:
    """Create or replace the view ``name`` over ``folders`` under ``base_path``, creating its database if needed.

    Unlike an external table, a view can span multiple folders, is replaced atomically and is read-only.
    """
    check_view_name(spark, name, base_path)
    if folders:
        path_glob = f"{files.escape_glob(base_path)}/{{{','.join(folders)}}}".replace(
            "`", "``"
        )
        query = f"SELECT {', '.join(schema.names)} FROM parquet.`{path_glob}`"
    else:
        null_columns = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in schema
        )
        query = f"SELECT {', '.join(null_columns)} WHERE false"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('tillwork.home' = '{short_hash(base_path)}') AS {query}"
    )


def _normalize_location(location: str) -> str:
    return location.replace(":///", ":/")
