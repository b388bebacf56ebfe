"""Slow, pure-Python reference implementations of operators whose results cannot be expressed in SQL."""

import hashlib
import re
import string
from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise

from tests.llm.corpora import lowercase_ascii


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_leaf(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def merkle_root(node: str, proof: list[tuple]) -> str:
    for left_siblings, right_siblings in proof:
        node = sha256(*left_siblings, node, *right_siblings)
    return node


def _build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
    root, parent_proofs = _build_merkle_tree(
        [sha256(*group) for group in groups], fanout
    )
    return root, [
        [(group[:i], group[i + 1 :]), *parent_proof]
        for group, parent_proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def merkle_proofs(rows: list[tuple], fanout: int = 16) -> tuple[str, list[tuple]]:
    """Return the Merkle root of ``(doc_id, source, ...)`` rows and a ``(row, subroot, proof)`` tuple for each row."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            merkle_leaf(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        _build_merkle_tree(list(map(merkle_leaf, source_rows)), fanout)
        for source_rows in source_groups
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return root, [
        (row, subroot, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def repair(rows: list[tuple]) -> tuple:
    """Count the defects in a conversation's ``(turn, role, text)`` rows and find its minimum-cost repair.

    Returns ``(gaps, blank, duplicate, truncated, illegal, cost, audit, lines)``.
    """
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        defects.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else "truncated" * (last_char not in ".!?")
            )
        )
        seen.add((role, text))

    @cache
    def find_best_repair(index: int, prev_initial: str, n_inserted: int) -> tuple:
        """Return the minimum ``(cost, audit, lines)`` for ``rows[index:]``, given the previous role's first letter."""

        def apply_edit(cost: int, op_code: str, role: str, text: str) -> tuple:
            suffix = (
                find_best_repair(index, role[0], n_inserted + 1)
                if op_code == "I"
                else find_best_repair(index + 1, role[0], 0)
            )
            return cost + suffix[0], op_code + suffix[1], (f"{role}:{text}", *suffix[2])

        expected_role = "assistant" if prev_initial == "u" else "user"
        candidates = (
            [apply_edit(5, "I", expected_role, "")]
            if n_inserted < 3
            else [(1 << 60, "", ())]
        )
        if index == len(rows):
            return (0, "", ()) if prev_initial in ("", "a") else candidates[0]
        cost, audit, lines = find_best_repair(index + 1, prev_initial, 0)
        candidates.append((cost + 2, "D" + audit, lines))
        if defects[index] not in ("blank", "duplicate"):
            (_, role, text), penalty = rows[index], 5 * bool(defects[index])
            candidates.append(apply_edit(penalty + 1, "R", expected_role, text))
            if role[:1] == expected_role[0] or (role[:1], prev_initial) == ("s", ""):
                candidates.append(apply_edit(penalty, "K", role, text))
        return min(candidates)

    for index in reversed(range(len(rows))):
        for prev_initial in ("", *"sua"):
            find_best_repair(index, prev_initial, 0)
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(
        prev_row[1][:1] + next_row[1][:1] not in ("su", "ua", "au")
        for prev_row, next_row in pairwise(rows)
    )
    return (
        gaps,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        illegal,
        *find_best_repair(0, "", 0),
    )


def contamination(text: str | None, items: list[tuple], ngram_size: int = 10) -> tuple:
    """Return ``(n_words, n_hit, item_ids, spans)`` for the n-gram overlap of a text with ``(item_id, text)`` rows."""

    def find_words(content: str | None) -> list[re.Match]:
        return list(
            re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(content))
        )

    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = tuple(match[0] for match in find_words(item_text))
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[i : i + ngram_size], set()).add(item_id)
    word_matches = find_words(text)
    hit_positions = set()
    item_ids = set()
    words = tuple(match[0] for match in word_matches)
    for length in set(map(len, item_ids_by_ngram)):
        for i in range(len(words) - length + 1):
            if words[i : i + length] in item_ids_by_ngram:
                hit_positions.update(range(i, i + length))
                item_ids |= item_ids_by_ngram[words[i : i + length]]
    hit_ranges = zip(
        sorted(i for i in hit_positions if i - 1 not in hit_positions),
        sorted(i for i in hit_positions if i + 1 not in hit_positions),
    )
    spans = [
        (first, last + 1, word_matches[first].start(), word_matches[last].end())
        for first, last in hit_ranges
    ]
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None})), spans


def find_secrets_by_format(text: str) -> Iterator[tuple]:
    """Yield ``(start, rank of the kind, kind:start:end)`` for each secret with a known format, without regex matching."""

    def skip_chars(start: int, allowed: str, max_chars: int = len(text)) -> int:
        lookahead = text[start : start + max_chars]
        return start + len(lookahead) - len(lookahead.lstrip(allowed))

    def match_assignment(start: int) -> tuple | None:
        keywords = "password passwd secret token apikey api_key".split()
        keyword = "".join(
            filter(lowercase_ascii(text[start : start + 8]).startswith, keywords)
        )
        operator_pos = skip_chars(skip_chars(start + len(keyword), "\"'", 1), " ")
        value_start = skip_chars(skip_chars(operator_pos + 1, " "), "\"'", 1)
        end = skip_chars(value_start, string.ascii_letters + string.digits + "+/_.=-")
        return (
            (end, end - value_start >= 12)
            if keyword
            and skip_chars(operator_pos, ":=") > operator_pos
            and end > value_start
            else None
        )

    def match_access_key(start: int) -> tuple | None:
        end = skip_chars(start, string.ascii_uppercase + string.digits)
        return (end, end - start >= 18) if text.startswith("AKIA", start) else None

    def match_hex(start: int) -> tuple | None:
        end = skip_chars(start, "0123456789abcdef")
        return (end, end - start >= 16) if end > start else None

    for rank, (kind, matcher) in enumerate(
        {
            "assign": match_assignment,
            "access": match_access_key,
            "hex": match_hex,
        }.items()
    ):
        start = 0
        while start < len(text):
            end, is_long_enough = matcher(start) or (start + 1, False)
            if is_long_enough:
                yield start, rank, f"{kind}:{start}:{end}"
            start = end
