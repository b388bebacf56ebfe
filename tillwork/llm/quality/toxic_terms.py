"""Learn toxic terms from labelled documents, covering languages and slang that static word lists miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwork.llm.corpus import select_texts
from tillwork.llm.quality.copies import with_near_duplicate_groups
from tillwork.llm.quality.measurements import extract_terms
from tillwork.llm.text import evaluate_once
from tillwork.plans.scratch import materialize, scratch_scope
from tillwork.plans.sequences import RunningTotal, scan_all

_Z_SCORE_THRESHOLD = 2


def learn_toxic_terms(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_terms: int | None = None,
    max_clean_share: float = 2e-4,
) -> list[str]:
    """Return terms found in significantly more toxic than clean texts (z >= 2), given ``(doc_id, toxic)`` labels.

    At most ``max_labels`` ids are sampled by hash. Terms are selected in ascending order of frequency in clean
    text while their cumulative share of it stays within ``max_clean_share``, which excludes common words.
    The number of terms is unlimited unless ``max_terms`` is set.

    Exact and near duplicates count once, so duplicating a toxic text cannot get its rare words selected.
    Ties are broken by toxic text count, then alphabetically. Label rows containing a null are ignored. An id with
    conflicting labels is toxic, and rows with the same id share its label. Null texts are treated as empty, and
    texts are never truncated. The result is empty unless both classes are present. Other columns are ignored.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    examples = (
        select_texts(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )

    n_toxic = col("toxic_texts")
    n_clean = col("clean_texts")
    with scratch_scope():
        term_counts = materialize(
            _count_terms_by_label(with_near_duplicate_groups(materialize(examples)))
        )
        (total_clean_tokens,) = term_counts.agg(F.sum("clean_uses")).first()
        if not total_clean_tokens:
            return []
        significant_terms = term_counts.where(
            n_toxic - n_clean >= _Z_SCORE_THRESHOLD * sqrt(n_toxic + n_clean)
        )
        candidates = materialize(
            significant_terms.select("clean_uses", (-n_toxic).alias("rarity"), "term")
        )
        ranked_terms = scan_all(
            candidates,
            *candidates.columns,
            place=RunningTotal(lit(1)),
            spent=RunningTotal(col("clean_uses")),
        )
        selected_terms = ranked_terms.where(
            col("spent") <= max_clean_share * total_clean_tokens
        )
        if max_terms is not None:
            selected_terms = selected_terms.where(col("place") <= max_terms)
        return sorted(term for (term,) in selected_terms.select("term").collect())


def _count_terms_by_label(examples: DataFrame) -> DataFrame:
    """Aggregate ``(text, toxic, group)`` rows into ``(term, toxic_texts, clean_texts, clean_uses)``.

    Texts with the same group and label count as one document, using each term's maximum frequency among them.
    """
    terms = col("terms")
    sorted_terms_df = examples.select(
        "group",
        "toxic",
        evaluate_once(sort_array(extract_terms(col("text")))).alias("terms"),
    )
    run_ends = transform(
        terms,
        lambda term, index: when(~term.eqNullSafe(get(terms, index + 1)), index + 1),
    )
    runs_df = sorted_terms_df.withColumn("ends", evaluate_once(array_compact(run_ends)))

    def to_term_count(end: Column, run_index: Column) -> Column:
        start = coalesce(get("ends", run_index - 1), lit(0))
        return struct(get(terms, start).alias("term"), (end - start).alias("uses"))

    is_toxic = col("toxic")
    return (
        runs_df.select("group", "toxic", inline(transform("ends", to_term_count)))
        .groupBy("term", "group", "toxic")
        .agg(F.max("uses").alias("uses"))
        .groupBy("term")
        .agg(
            count_if(is_toxic).alias("toxic_texts"),
            count_if(~is_toxic).alias("clean_texts"),
            F.sum(when(is_toxic, 0).otherwise(col("uses"))).alias("clean_uses"),
        )
    )
