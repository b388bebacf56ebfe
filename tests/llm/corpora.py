"""Small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

DOCUMENTS = "doc_id long, text string, source string"

_CONFLICTING_COLUMN_NAMES = """
    row _row key count size start end length offset group words _words _text fingerprint root keeper document digest
    failures measurements kept n_words findings labels score scan found priority origin weight target block ids
    symbols token held_out n_tokens draw part head body layout leaf route path prefix digit children proof request
    chat rows place fault state rest spans window item_ids prompt response messages instruction output slot
""".split()


def frame(
    spark: SparkSession, rows: list[tuple], ddl: str, clashing: bool = False
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns(
        {
            name: lit("extra")
            for name in _CONFLICTING_COLUMN_NAMES
            if clashing and name not in schema.names
        }
    )


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic text, one sentence per line, that passes the quality rules."""
    rng = Random(seed)

    def generate_word() -> str:
        syllables = rng.choices(
            "ba de ki lo mu na pe ri so tu vé wa".split(), k=rng.randint(2, 4)
        )
        return (
            rng.choice(["the", "and", "of"])
            if rng.random() < 0.2
            else "".join(syllables)
        )

    return "".join(
        generate_word() + (".\n" if i % 12 == 11 else " ") for i in range(n_words)
    ).strip()


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, duplicate texts, rows and ids, and unusual characters."""
    return [
        (1, generate_prose(1), "a"),
        (2, generate_prose(1), "b"),
        (3, generate_prose(3), "a"),
        (3, generate_prose(3), "a"),
        (4, generate_prose(4), None),
        (4, generate_prose(40), "b"),
        (None, generate_prose(5), "a"),
        (None, None, None),
        (6, None, "a"),
        (7, "", "empty"),
        (8, " \t\r\n\x0b\x0c ", "b"),
        (9, "One", "Z"),
        (
            10,
            "ÉCOLE École école İSTANBUL K \U0001f600 x y a\x00b é ^ <|endoftext|> it's",
            "é",
        ),
        (
            -(1 << 63),
            "go go go go go stop\ngo go go go go stop\n\n \ngo go go go go stop\r",
            "a",
        ),
        ((1 << 63) - 1, generate_prose(12, 40_000), "b"),
        (13, "x" * 30_000, "a"),
    ]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def reference_simhash(
    text: str | None, shingle_words: int, weight=lambda term: 1
) -> int:
    """Compute the SimHash fingerprint bit by bit and return it as an unsigned integer."""
    words = split(lowercase_ascii(text))
    terms = [
        " ".join(words[i : i + shingle_words]).encode()
        for i in range(max(len(words) - shingle_words + 1, 1))
    ]
    weighted_hashes = [
        (xxh64_intdigest(term, 42), weight(term)) for term in terms if term
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(w if term_hash >> bit & 1 else -w for term_hash, w in weighted_hashes)
        > 0
    )


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def clustered_fingerprints(seed: int, count: int = 400) -> list[int]:
    """Generate distinct signed fingerprints: a dense cluster, chains at all small Hamming distances, and isolated values."""
    rng = Random(seed)
    fingerprints = [rng.getrandbits(64)]
    fingerprints += [
        fingerprints[0] ^ rng.getrandbits(9) << 20 for _ in range(count // 8)
    ]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        fingerprints.append(
            rng.choice(fingerprints[-9:]) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    return sorted(set(map(signed, fingerprints)))


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 64)).bit_count()
