"""Read a corpus and identify its rows when ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, xxhash64

from tillwork import files
from tillwork.llm.text import or_empty
from tillwork.plans.scratch import materialize
from tillwork.sources.warehouse import empty_dataframe


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(doc_id, toxic)`` from the ``labels`` table, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, f"{data_dir}/labels.parquet"):
        return empty_dataframe(spark, "doc_id long, toxic int")
    return read_corpus(spark, data_dir, "labels").select("doc_id", "toxic")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), or_empty("text").alias("text"))


def with_row_id(df: DataFrame, name: str = "row") -> DataFrame:
    """Add a unique row id. Each partition is sorted first so that a retried task assigns the same ids."""
    return df.sortWithinPartitions(*df.columns).withColumn(
        name, monotonically_increasing_id()
    )


def document_key(*content_cols: str) -> Column:
    """Build a compact, non-null join key from ``doc_id`` and a hash of ``content_cols``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*content_cols).alias("digest"),
    )


def filter_documents(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one row of ``documents`` per kept ``key``. ``decisions`` must have ``(key, kept)`` for every row.

    Only rejected and duplicate keys are joined to the documents. If there are few of them, Spark broadcasts
    them after checking their size, and the remaining documents are not shuffled.
    """
    keyed_df = documents.select(key.alias("key"), struct("*").alias("document"))
    flagged_keys = materialize(
        decisions.groupBy("key", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    result_df = keyed_df.join(flagged_keys, "key", "left_anti")
    duplicate_keys = flagged_keys.where("kept")
    if not duplicate_keys.isEmpty():
        result_df = result_df.union(
            keyed_df.join(duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return result_df.select("document.*")


def join_documents(
    documents: DataFrame, key: Column, selected_df: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Join each row of ``selected_df`` to its row in ``documents`` on ``key``, adding it as the ``document`` struct.

    Documents with the same key are deduplicated to an arbitrary row. ``all_keys`` holds the ``key`` of every row
    and identifies the duplicates, so only those are shuffled for deduplication. The remaining documents are not
    shuffled as long as ``selected_df`` is small enough to broadcast.
    """
    keyed_df = documents.select(key.alias("key"), struct("*").alias("document"))
    duplicate_keys = materialize(
        all_keys.groupBy("key").count().where(col("count") > 1).select("key")
    )
    if not duplicate_keys.isEmpty():
        deduplicated_df = keyed_df.join(
            duplicate_keys, "key", "left_semi"
        ).dropDuplicates(["key"])
        keyed_df = keyed_df.join(duplicate_keys, "key", "left_anti").union(
            deduplicated_df
        )
    return keyed_df.join(materialize(selected_df), "key")
