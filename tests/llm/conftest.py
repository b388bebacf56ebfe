from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import DOCUMENTS, frame, edge_case_documents


@pytest.fixture
def corpus_dir(
    tmp_path_factory: pytest.TempPathFactory, spark
) -> Callable[[list[tuple]], str]:
    """Return a factory that writes an input directory from ``(doc_id, text, source)`` rows."""

    def write_corpus(rows: list[tuple]) -> str:
        input_dir = tmp_path_factory.mktemp("corpus")
        docs_df = frame(spark, rows, DOCUMENTS).selectExpr(
            "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
        )
        pq.write_table(docs_df.toArrow(), input_dir / "documents.parquet")
        return str(input_dir)

    return write_corpus


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return edge_case_documents()


@pytest.fixture(scope="session")
def odd(spark, odd_rows) -> DataFrame:
    """Edge-case documents, with extra columns whose names collide with those the operators create."""
    return frame(spark, odd_rows, DOCUMENTS, clashing=True)


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return frame(spark, [], DOCUMENTS)
