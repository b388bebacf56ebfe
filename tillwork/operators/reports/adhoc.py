"""User-defined ad hoc reports in Spark SQL."""

import re
from collections.abc import Mapping
from itertools import chain, count

from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwork.plans.joins import union_all
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize, scratch_scope
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Warehouse, Write, empty_dataframe

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT_RE = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)
_NAME_RE = re.compile(r"^\s*--\s*name:\s*(\w+)\s*$", re.MULTILINE | re.ASCII)
_SUMMARY_SCHEMA = "report string, columns string, row_count bigint, refused string"


def build_sql_script(statements: DataFrame) -> str:
    """Concatenate a table of statements into a script. They are collected because SQL is submitted from the driver."""
    return "\n".join(
        row.statement for row in statements.dropna().orderBy("statement_id").collect()
    )


def parse_named_statements(script: str) -> dict[str, str]:
    """Split a script on semicolons. A ``-- name: <name>`` line names a statement; unnamed ones are numbered."""
    sql_texts = [
        text
        for text in _STATEMENT_RE.findall(script)
        if re.sub(_COMMENT_PATTERN, "", text, flags=re.DOTALL).strip()
    ]
    statements = {}
    for number, text in enumerate(sql_texts, 1):
        name_match = _NAME_RE.search(text)
        name = name_match[1] if name_match else f"statement_{number}"
        if name in statements:
            raise ValueError(f"two statements are named {name}")
        statements[name] = text.strip()
    return statements


def run_reports(
    shop: Shop,
    statements: Mapping[str, str],
    warehouse: Warehouse,
    strict: bool = False,
) -> DataFrame:
    """Publish each query's result as table ``report_<name>`` and return one summary row per query.

    Statements run as subqueries, so Spark rejects DDL and DML. If a statement is rejected or fails at runtime,
    its error is recorded in the ``refused`` column and the others continue. With ``strict``, the error is raised.
    All results are published in one release. Duplicate column names get a numeric suffix, as in ``name_2``.
    """
    spark = warehouse.spark

    def try_run_query(name: str) -> DataFrame | str:
        try:
            df = spark.sql(f"SELECT * FROM (\n{statements[name]}\n)")
            return materialize(df.toDF(*_make_column_names_unique(df.columns)))
        except PySparkException as error:
            if strict:
                raise
            reason = str(error).strip().partition("\n")[0].partition(" SQLSTATE")[0]
            return (
                f"not a valid query: {reason}"
                if isinstance(error, ParseException)
                else reason
            )

    shop.create_views()
    with scratch_scope():
        outcomes = run_concurrently(spark, try_run_query, statements)
        results = {
            name: outcome
            for name, outcome in outcomes.items()
            if isinstance(outcome, DataFrame)
        }
        release = warehouse.publish(
            {f"report_{name}": Write(df) for name, df in results.items()}
        )

    def summarize_report(name: str) -> DataFrame:
        if name not in results:
            return spark.range(1).select(
                lit(name).alias("report"), lit(outcomes[name]).alias("refused")
            )
        summary_columns = lit(name), lit(", ".join(results[name].columns)), F.count("*")
        return (
            release.read(f"report_{name}")
            .agg(*summary_columns)
            .toDF("report", "columns", "row_count")
        )

    return union_all(
        [empty_dataframe(spark, _SUMMARY_SCHEMA), *map(summarize_report, statements)]
    )


def _make_column_names_unique(columns: list[str]) -> list[str]:
    unique_names = {}
    for column in columns:
        candidates = chain([column], (f"{column}_{suffix}" for suffix in count(2)))
        name = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in unique_names
        )
        unique_names[name.lower()] = name
    return list(unique_names.values())
