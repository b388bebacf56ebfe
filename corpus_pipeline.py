"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py run DATA_DIR --work-dir DIR``.

Each stage consumes the full output of the previous one. All stages except the last preserve their input
columns, and empty input produces empty output. Every stage processes each text without truncation,
regardless of length, and is unaffected by extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillwork.cli import main
from tillwork.llm.corpus import read_corpus, read_labels
from tillwork.llm.jobs import EOS_TOKEN_ID, SOURCE_WEIGHTS, default_tokenizer
from tillwork.llm.mixing import assign_cyclic_weights, mix
from tillwork.llm.near_duplicates import drop_near_duplicates
from tillwork.llm.packing import pack
from tillwork.llm.quality.ledger import keep_good
from tillwork.llm.quality.toxic_terms import learn_toxic_terms
from tillwork.llm.secrets.scan import redact_secrets
from tillwork.plans.scratch import scratch_scope
from tillwork.sources.versions import file_version
from tillwork.sources.warehouse import Warehouse, Write


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    Duplicate rows are kept or dropped together. If ``sf_dir`` has ``labels``, toxic terms are learned from them.
    """
    return keep_good(
        docs, toxic_terms=learn_toxic_terms(docs, read_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, duplicate rows and near duplicates, keeping the row with the lowest id per group.

    Null, empty and blank texts form one group. A row with a null id is kept only if its group has no non-null id.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No rows are dropped; null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source, including null, reaches its target share.

    Upsampled copies keep their id. Rows and output files follow the mixing schedule's order.
    Null texts and texts with no words are dropped.
    """
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).whole_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks of every row, including duplicates, with their token ids and positions in the sequences.

    A null or empty text yields only the EOS token. Rows with a null id are packed like any other.
    """
    return pack(docs, default_tokenizer(), EOS_TOKEN_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", remove_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply the stages to the ``documents`` in ``sf_dir``, writing each result as Parquet under ``work_dir``.

    A rerun with the same ``work_dir`` and unchanged input resumes after the last completed stage.
    By default, every run gets a new directory under ``spark.checkpoint.dir``.
    """
    warehouse = Warehouse(spark, work_dir)
    docs = read_corpus(spark, sf_dir)
    version = file_version(docs, read_labels(spark, sf_dir))
    for name, stage in STAGES:
        with scratch_scope():
            release = warehouse.publish_once(
                f"{name} {version}", lambda _: {name: Write(stage(spark, docs, sf_dir))}
            )
        docs = release.read(name)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run}, prog="corpus_pipeline")
