from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import DOCUMENTS, frame, split
from tests.support.compare import assert_rows, collect_rows
from tillwork.llm.mixing import assign_cyclic_weights, mix

WEIGHTS = "source string, weight double"
ROWS = [
    (
        i,
        "word " * (1 + i * 7 % 40),
        "hot" if i % 2 else "tiny" if i % 100 == 0 else f"s{i % 6}",
    )
    for i in range(900)
]
SOURCE_WEIGHTS = {"hot": 1.0, "tiny": 3.0, "s0": 2.0, "s2": 1.0, "s4": 0.5}


def reference_targets(rows, weights):
    """Allocate 150% of the corpus by weight, capping each source at twice its size and redistributing the excess."""
    sizes, capped = Counter(), {}
    for _, text, source in rows:
        sizes[source] += len(split(text))
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return sizes, shares | capped
        capped |= newly_capped


def assert_report(report, rows, weights):
    sizes, targets = reference_targets(rows, weights)
    report = report.sparkSession.createDataFrame(report.toArrow())
    expected = [
        (doc_id, len(split(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_rows(report.select("doc_id", "size", "source_size", "target"), expected)
    assert report.where("taken < 0 OR taken > 2 * size").isEmpty()
    assert all(
        abs(taken - targets[source]) <= 0.5
        for source, taken in collect_rows(report.groupBy("source").sum("taken"))
    )


@pytest.fixture(scope="module")
def mixed(spark):
    return mix(
        frame(spark, ROWS, DOCUMENTS),
        frame(spark, [*SOURCE_WEIGHTS.items()], WEIGHTS),
        block_words=16,
    )


@pytest.fixture(scope="module")
def pieces(mixed):
    return collect_rows(
        mixed.pieces, "slot", "offset", "length", "source", "doc_id", "epoch", "start"
    )


def test_sampled_word_counts_match_capped_targets(mixed):
    assert_report(mixed.report(), ROWS, SOURCE_WEIGHTS)


def test_slots_are_single_source_and_full_except_last_per_source(pieces):
    slot_sizes = Counter()
    slot_sources = defaultdict(set)
    for slot, offset, length, source, *_ in pieces:
        assert offset == slot_sizes[slot]
        slot_sizes[slot] += length
        slot_sources[slot].add(source)
    assert max(slot_sizes.values()) == 16 and sum(
        size < 16 for size in slot_sizes.values()
    ) <= len(SOURCE_WEIGHTS)
    assert all(len(sources) == 1 for sources in slot_sources.values())


def test_every_schedule_prefix_approximates_target_weights(pieces):
    schedule = [source for _, offset, _, source, *_ in pieces if offset == 0]
    total_counts = Counter(schedule)
    prefix_counts = Counter()
    for prefix_length, source in enumerate(schedule, 1):
        prefix_counts[source] += 1
        assert (
            abs(
                prefix_counts[source]
                - prefix_length * total_counts[source] / len(schedule)
            )
            < 5
        )


def test_document_order_is_shuffled_and_independent_of_partitioning(spark, pieces):
    remixed = mix(
        frame(spark, ROWS[::-1], DOCUMENTS).repartition(5),
        frame(spark, [*SOURCE_WEIGHTS.items()], WEIGHTS),
        block_words=16,
    )
    assert (
        collect_rows(
            remixed.pieces,
            "slot",
            "offset",
            "length",
            "source",
            "doc_id",
            "epoch",
            "start",
        )
        == pieces
    )
    first_epoch, second_epoch = (
        [row[4] for row in pieces if row[3] == "s0" and row[5:] == (epoch, 0)]
        for epoch in (0, 1)
    )
    assert (
        sorted(first_epoch) == sorted(second_epoch)
        and sorted(first_epoch) != first_epoch != second_epoch
    )


def test_whole_documents_match_targets_within_half_a_document(mixed):
    word_counts = Counter()
    rows = collect_rows(mixed.whole_documents())
    for _, text, source in rows:
        word_counts[source] += len(split(text))
    assert set(rows) <= set(ROWS) and max(Counter(rows).values()) == 2
    assert all(
        abs(word_counts[source] - target) <= 21
        for source, target in reference_targets(ROWS, SOURCE_WEIGHTS)[1].items()
    )


def test_slot_assignment_follows_van_der_corput_sequence(pieces):
    schedule = {slot: source for slot, _, _, source, *_ in pieces}
    blocks = {
        source: -(-int(target + 0.5) // 16)
        for source, target in reference_targets(ROWS, SOURCE_WEIGHTS)[1].items()
    }
    unit_interval = [source for source in sorted(blocks) for _ in range(blocks[source])]
    expected = {}
    for slot in range(2 * len(unit_interval)):
        point = sum(
            int(bit) / 2 ** (position + 1)
            for position, bit in enumerate(reversed(f"{slot:b}"))
        )
        source = unit_interval[int(point * len(unit_interval))]
        if blocks[source]:
            expected[slot], blocks[source] = source, blocks[source] - 1
    assert schedule == expected


def test_whole_documents_follow_schedule_order(mixed, pieces):
    midpoints = {doc_id: (len(split(text)) - 1) // 2 for doc_id, text, _ in ROWS}
    expected = [
        doc_id
        for _, _, length, _, doc_id, _, start in pieces
        if start <= midpoints[doc_id] < start + length
    ]
    assert [row.doc_id for row in mixed.whole_documents().collect()] == expected


def test_edge_case_rows_with_cyclic_weights(odd, odd_rows):
    expected = {"Z": 3, "a": 1, "b": 2, "empty": 3, "é": 1, None: 2}
    weights = assign_cyclic_weights(odd, (3, 1, 2))
    assert dict(collect_rows(weights)) == expected
    mixed = mix(odd, weights)
    assert_report(mixed.report(), odd_rows, expected)
    assert mixed.whole_documents().columns == odd.columns
    assert mixed.whole_documents().where("doc_id = 3").count() == 4


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    report = mix(
        frame(spark, ROWS, DOCUMENTS),
        frame(spark, [("hot", 1.0), ("s0", 0.0)], WEIGHTS),
        budget=0.1,
    ).report()
    assert collect_rows(report.where("taken > 0").select("source").distinct()) == [
        ("hot",)
    ]


def test_empty_corpus(nothing):
    assert mix(nothing, assign_cyclic_weights(nothing, (1,))).report().isEmpty()
