"""Table fingerprints that let a job detect work it has already completed."""

import hashlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from tillwork import files
from tillwork.plans.joins import union_all


def short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Hash the given columns, casting to decimal so the hashes can be summed without overflow."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(lit(seed), *columns, *map(isnull, columns)).cast("decimal(20,0)")


def content_version(*dfs: DataFrame) -> str:
    """Fingerprint the rows in a single scan, independent of row order, file names and modification times."""
    hashes = union_all(
        df.select(row_hash(df.columns, index).alias("hash"))
        for index, df in enumerate(dfs)
    )
    return short_hash(str(tuple(hashes.agg(count("*"), F.sum("hash")).first())))


def file_version(*dfs: DataFrame) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten. Reads only metadata."""
    paths = [files.escape_glob(unquote(uri)) for df in dfs for uri in df.inputFiles()]
    if not paths:
        return short_hash("")
    listing = dfs[0].sparkSession.read.format("binaryFile").load(paths)
    return content_version(listing.select("path", "length", "modificationTime"))
