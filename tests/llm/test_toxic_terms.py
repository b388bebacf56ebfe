"""Tests for toxic term learning. All slang in this file is synthetic."""

import re
from itertools import islice, product
from random import Random
from string import ascii_lowercase

from pyspark.sql.functions import avg, col, crc32, lit

from tests.llm.corpora import DOCUMENTS, frame, generate_prose
from tests.support.compare import collect_rows
from tillwork.llm.corpus import read_corpus, read_labels
from tillwork.llm.quality.ledger import apply_policy, build_ledger, keep_good
from tillwork.llm.quality.rules import NON_ABUSIVE_POLICY
from tillwork.llm.quality.toxic_terms import learn_toxic_terms

LABELS = "doc_id long, toxic int"
CLEAN = [(generate_prose(seed), 0) for seed in range(60)]


def learn_terms_from_examples(spark, examples, **options):
    documents = frame(
        spark,
        [(i, text, None) for i, (text, _) in enumerate(examples)],
        DOCUMENTS,
        clashing=True,
    )
    labels = frame(
        spark,
        [(i, toxic) for i, (_, toxic) in enumerate(examples)],
        LABELS,
        clashing=True,
    )
    return learn_toxic_terms(documents.withColumn("toxic", lit(1)), labels, **options)


def rare_words(count):
    return [
        "qx" + "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=3), count)
    ]


def test_term_must_appear_in_several_distinct_toxic_texts(spark):
    toxic_texts = (
        [f"{i} the Grümph zorg" for i in range(4)] + ["snerk " * 9] * 9 + ["zorg"]
    )
    examples = [*CLEAN, *((text, 1) for text in toxic_texts)]
    assert learn_terms_from_examples(spark, examples) == ["grümph", "zorg"]
    assert learn_terms_from_examples(spark, examples, max_terms=1) == ["zorg"]
    assert learn_terms_from_examples(spark, examples, max_labels=3) == []


def test_common_words_are_not_learned_from_toxic_near_duplicates(spark):
    other_examples = [(f"zorg {i}", 1) for i in range(3)]
    terms = learn_terms_from_examples(
        spark,
        [
            *CLEAN,
            *other_examples,
            *((f"{generate_prose(99)} zorg {i}", 1) for i in range(500)),
        ],
    )
    false_positives = [
        term for text, _ in CLEAN for term in re.findall(r"\w+", text) if term in terms
    ]
    assert "zorg" in terms and len(false_positives) <= 1
    assert terms == ["zorg"]


def test_long_toxic_near_duplicates_do_not_mask_other_toxic_texts(spark):
    rng, words = Random(0), rare_words(2_500)
    near_duplicates = [
        " ".join(word for word in words if rng.random() > 0.01) for _ in range(20)
    ]
    other_texts = [f"{generate_prose(seed, 60)} zorg zorg" for seed in range(100, 106)]
    terms = learn_terms_from_examples(
        spark, [*CLEAN, *((text, 1) for text in [*near_duplicates, *other_texts])]
    )
    test_df = frame(
        spark,
        [
            (0, generate_prose(200, 60), None),
            (1, f"{generate_prose(200, 60)} zorg zorg", None),
        ],
        DOCUMENTS,
    )
    assert collect_rows(keep_good(test_df, toxic_terms=terms), "doc_id") == [(0,)]
    assert terms == ["zorg"]


def test_learns_all_discriminative_terms(spark):
    slang = rare_words(2_500)
    toxic_examples = [
        (" ".join(Random(seed).sample(slang, len(slang))), 1) for seed in range(4)
    ]
    assert learn_terms_from_examples(spark, [*CLEAN, *toxic_examples]) == slang


def test_large_and_small_term_lists_give_same_results(spark):
    toxic_text = generate_prose(0, 60) + " Zorg, zorg!"
    rows = [
        (1, toxic_text, "a"),
        (1, toxic_text, "a"),
        (1, generate_prose(1, 60) + " zorg", "b"),
        (None, generate_prose(2), None),
        (2, None, "a"),
    ]
    documents = frame(spark, rows, DOCUMENTS, clashing=True)
    many_terms = [*rare_words(12_000), "zorg"]
    for transform in (build_ledger, keep_good):
        assert collect_rows(
            transform(documents, toxic_terms=many_terms)
        ) == collect_rows(transform(documents, toxic_terms=["zorg"]))


def test_edge_case_labels_and_empty_tables(spark, odd, nothing):
    labels = frame(
        spark,
        [(None, 1), (1, None), (3, 0), (3, 0), (4, 0), (4, 1), (6, 1), (13, 1)],
        LABELS,
    )
    assert learn_toxic_terms(odd, labels) == learn_toxic_terms(nothing, labels) == []
    assert learn_terms_from_examples(spark, [(f"zorg {i}", 1) for i in range(9)]) == []


def test_only_current_policy_rejects_high_toxic_term_density(spark):
    texts = [
        generate_prose(0, 60) + " zorg",
        generate_prose(0, 198) + " zorg zorg",
        generate_prose(0, 197) + " Zorg, zorg!",
    ]
    documents = frame(
        spark, [(i, text, None) for i, text in enumerate(texts)], DOCUMENTS
    )
    assert collect_rows(keep_good(documents, toxic_terms=["zorg"]), "doc_id") == [
        (0,),
        (1,),
    ]
    assert keep_good(documents, NON_ABUSIVE_POLICY, ["zorg"]).count() == 3


def test_held_out_accuracy_on_non_english_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    documents = read_corpus(spark, data_dir)
    labels = read_labels(spark, data_dir)
    is_held_out = crc32("text") % 4 == 0
    terms = learn_toxic_terms(documents.where(~is_held_out), labels)
    test_df = documents.where(is_held_out & (col("lang") != "en")).join(
        labels, "doc_id", "left_semi"
    )
    result = apply_policy(
        build_ledger(test_df, terms).where(NON_ABUSIVE_POLICY.keeps(col("failures")))
    ).join(labels, "doc_id")
    pass_rates = dict(
        collect_rows(result.groupBy("toxic").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[0] > 0.99 and pass_rates[1] < 0.3
