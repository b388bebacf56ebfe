"""Merkle manifest of a corpus: one root digest covering all documents, and a short inclusion proof for each.

Each source's documents form a tree, and the source subroots form a top-level tree. Inner nodes are
content-addressed as ``digest -> children``, which deduplicates identical subtrees. A leaf's *route* is the
base-``fanout`` digits of its source's index followed by those of its rank. A proof is built by following the
route down from the root and collecting the siblings at each level, then reversed to run from the leaf up.

Routes with a common prefix are traversed together, so only one path per group of sibling leaves is shuffled.
Everything runs in built-in Spark functions, and no group is larger than the fan-out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwork.plans.joins import prepare_for_skew_join, union_all
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import Sequences, RunningTotal, scan_all
from tillwork.sources.warehouse import Warehouse, Write

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TABLES = ("leaves", "sources", "nodes")
_ROUTE_TYPE = "array<int>"
_PATH_TYPE = "array<struct<before: array<string>, after: array<string>>>"


def sha256_digest(*parts: Column | str) -> Column:
    """Return the SHA-256 of the concatenated strings and string arrays, as lowercase hex."""
    return sha2(concat_ws("", *parts), 256)


def leaf_digest() -> Column:
    """Hash a row's :data:`FIELDS`, each serialized as ``<UTF-8 byte length>:<value>``, or as ``-`` if null."""
    values = (col(name).cast("string") for name in FIELDS)
    return sha256_digest(
        *(
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
    )


def compute_merkle_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its proof. No manifest is required."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha256_digest(step["before"], node, step["after"]),
    )


def sibling_digests(proof: Column) -> Column:
    """Flatten a proof into its digests, ordered by level and then from left to right."""
    return flatten(transform(proof, lambda step: concat(step["before"], step["after"])))


@dataclass(frozen=True)
class Manifest:
    """The tables that make up a Merkle manifest. ``root`` is ``None`` for an empty corpus.

    ``leaves``: ``(doc_id, source, rank, leaf)`` for every document.
    ``sources``: ``(source, route, height, subroot)``; ``route`` leads from the root to the subroot.
    ``nodes``: ``(digest, children)`` for every distinct inner node.
    """

    root: str | None
    fanout: int
    leaves: DataFrame
    sources: DataFrame
    nodes: DataFrame

    @classmethod
    def open(cls, warehouse: Warehouse) -> Manifest:
        """Load the most recently saved manifest."""
        release = warehouse.latest()
        if "manifest" not in release.tables:
            raise FileNotFoundError(f"{warehouse.root} holds no manifest")
        return cls(
            *release.read("manifest").first(),
            *(release.read(f"manifest_{name}") for name in _TABLES),
        )

    def save(self, warehouse: Warehouse) -> None:
        metadata = warehouse.spark.range(1).select(
            lit(self.root).cast("string"), lit(self.fanout)
        )
        tables = {f"manifest_{name}": Write(getattr(self, name)) for name in _TABLES}
        warehouse.publish(
            {"manifest": Write(metadata.toDF("root", "fanout")), **tables}
        )

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add ``leaf``, ``subroot`` and ``proof`` columns to rows that identify a leaf by ``source`` and ``rank``.

        A proof has one ``(before, after)`` step per level, from the leaf up. ``leaf`` and ``proof`` are null
        if the leaf does not exist. Duplicate requests and other columns are preserved.
        """
        request_df = requests.select(struct("*").alias("request"))
        request_df = request_df.join(
            self.sources, col("request.source").eqNullSafe(col("source")), "left"
        )
        route = concat(
            "route", _rank_to_digits(col("request.rank"), col("height"), self.fanout)
        )
        routed = materialize(
            request_df.select(
                "request", "subroot", array_prepend(route, 0).alias("route")
            )
        )
        split_routes = routed.select("request", "subroot", *_split_route(col("route")))

        with_parents = split_routes.join(
            self._descend(split_routes.select("prefix").dropna().distinct()),
            "prefix",
            "left",
        )
        leaf = get("children", "digit")
        path_from_root = F.slice(_extend_path(), 2, array_size("path"))
        proof_columns = {
            "leaf": leaf,
            "subroot": col("subroot"),
            "proof": when(leaf.isNotNull(), reverse(path_from_root)),
        }
        passthrough_columns = (
            col("request")[name].alias(name)
            for name in requests.drop(*proof_columns).columns
        )
        return with_parents.select(
            *passthrough_columns,
            *(value.alias(name) for name, value in proof_columns.items()),
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, leaf, subroot, root, proof, folded_root, verified)`` for each row of ``documents``.

        ``leaf`` and ``proof`` come from the manifest entry for the row's id. ``folded_root`` is recomputed from
        the row's current content and that proof, and the row is ``verified`` if it equals the manifest root.

        If several leaves share an id, including null, a row uses the first with a matching digest and falls back
        to the first with that id. A row with an unknown id has no proof and is not verified. Empty input returns
        no rows.
        """
        first_position = F.min(struct("source", "rank"))
        by_content = prepare_for_skew_join(
            self.leaves.groupBy(col("leaf").alias("shown")).agg(
                first_position.alias("equal")
            )
        )
        by_id = prepare_for_skew_join(
            self.leaves.groupBy(struct("doc_id").alias("id")).agg(
                first_position.alias("first")
            )
        )
        hashed = documents.select(
            struct(_doc_id_as_long()).alias("id"), leaf_digest().alias("shown")
        )
        with_positions = hashed.join(by_content, "shown", "left").join(
            by_id, "id", "left"
        )
        requests = with_positions.withColumn(
            "place", coalesce("equal", "first")
        ).select("id.doc_id", "shown", "place.*")
        return (
            self.prove(requests)
            .withColumns(
                {
                    "root": lit(self.root).cast("string"),
                    "folded_root": compute_merkle_root(col("shown"), col("proof")),
                }
            )
            .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root")
            .withColumn(
                "verified", (col("folded_root") == col("root")).eqNullSafe(True)
            )
        )

    def differences(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, status, n_missing, n_surplus)`` for each id where ``documents`` and the manifest differ.

        A proof only verifies a row that is present; this also detects deleted and duplicated rows. An id is
        ``missing`` if it has leaves without a row, ``surplus`` if it has rows without a leaf, and ``changed`` if
        both. Duplicates are counted, and null is treated as a regular id. An exact copy returns no rows.
        """
        expected = self.leaves.select("doc_id", "leaf", lit(-1).alias("excess"))
        actual = documents.select(_doc_id_as_long(), leaf_digest(), lit(1))
        mismatches = (
            expected.union(actual)
            .groupBy("doc_id", "leaf")
            .agg(F.sum("excess").alias("excess"))
            .where("excess != 0")
        )
        n_missing, n_surplus = (
            F.sum(greatest(col("excess") * sign, lit(0))) for sign in (-1, 1)
        )
        status = (
            when(n_surplus == 0, "missing")
            .when(n_missing == 0, "surplus")
            .otherwise("changed")
        )
        aggregations = (
            status.alias("status"),
            n_missing.alias("n_missing"),
            n_surplus.alias("n_surplus"),
        )
        return mismatches.groupBy("doc_id").agg(*aggregations)

    def _descend(self, target_routes: DataFrame) -> DataFrame:
        """Traverse the tree top-down, returning ``(prefix, children, path)`` for each node along ``target_routes``.

        Routes start at a virtual parent whose only child is the root, so a single-leaf tree needs no special case.
        """
        steps = target_routes.select(
            "prefix", posexplode("prefix").alias("depth", "digit")
        )
        ancestor_prefix = F.slice("prefix", 1, col("depth")).alias("prefix")
        branches = materialize(
            steps.groupBy(ancestor_prefix).agg(collect_set("digit").alias("fork"))
        )
        (depth,) = branches.agg(F.max(size("prefix") + 1)).first()
        virtual_parent = (
            array().cast(_ROUTE_TYPE),
            array(lit(self.root).cast("string")),
            array().cast(_PATH_TYPE),
        )
        initial_level = (
            target_routes.sparkSession.range(1, numPartitions=1)
            .select(*virtual_parent)
            .toDF("prefix", "children", "path")
        )
        levels = [materialize(initial_level)]
        for _ in range(depth or 0):
            edges = (
                levels[-1].join(branches, "prefix").withColumn("digit", explode("fork"))
            )
            child_nodes = edges.select(
                array_append("prefix", col("digit")).alias("prefix"),
                get("children", "digit").alias("digest"),
                _extend_path().alias("path"),
            )
            levels.append(
                materialize(
                    child_nodes.join(self.nodes, "digest").select(levels[0].columns)
                )
            )
        return union_all(levels)


def build_manifest(documents: DataFrame, fanout: int = 16) -> Manifest:
    """Build a manifest from rows with the :data:`FIELDS` columns. Texts are hashed map-side and never shuffled.

    Leaves are sorted by ``doc_id`` within each source, and sources by their UTF-8 bytes, both with nulls first.
    Each group of ``fanout`` consecutive nodes, including a smaller final group, is hashed into a parent node
    until one node remains.

    Null and empty values produce different leaves, and texts of any length are hashed in full. Every row
    becomes a leaf, including duplicates; rows that share an id are ordered by digest. Empty input produces
    empty tables and no root. Other columns are ignored.
    """
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    hashed = documents.select(
        _doc_id_as_long(), col("source").cast("string"), leaf_digest().alias("leaf")
    )
    # This tiebreaker only lets duplicate rows be split across slices. Their order does not affect any digest.
    hashed = materialize(hashed.withColumn("copy", monotonically_increasing_id()))
    ranked = (
        Sequences.sliced(hashed, "source", "doc_id", "leaf", "copy")
        .scan(count=RunningTotal(lit(1)))
        .rows
    )
    leaves = materialize(
        ranked.select("doc_id", "source", (col("count") - 1).alias("rank"), "leaf")
    )
    subroots, source_nodes = _build_trees(
        leaves.select("source", "rank", "leaf"), fanout
    )

    ranked_subroots = materialize(
        scan_all(subroots, "tree", count=RunningTotal(lit(1))).withColumn(
            "place", col("count") - 1
        )
    )
    root_df, top_nodes = _build_trees(
        ranked_subroots.select(lit(0), "place", "digest"), fanout
    )
    root, height = root_df.select("digest", "height").first() or (None, 0)
    sources = ranked_subroots.select(
        "tree", _rank_to_digits(col("place"), lit(height), fanout), "height", "digest"
    )
    nodes = (
        union_all([source_nodes, top_nodes])
        .distinct()
        .select(sha256_digest("children").alias("digest"), "children")
    )
    return Manifest(
        root,
        fanout,
        leaves,
        sources.toDF("source", "route", "height", "subroot"),
        materialize(nodes),
    )


def _build_trees(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Build Merkle trees bottom-up from ``(tree, rank, digest)`` rows.

    Return each tree's root as ``(tree, digest, height)``, and the children of each inner node.
    """
    level = leaves.toDF("tree", "rank", "digest")
    roots = []
    inner_nodes = []
    (max_rank,) = level.agg(coalesce(F.max("rank"), lit(0))).first()
    children = sort_array(collect_list(struct("rank", "digest")))["digest"]
    is_root = (col("run") == 0) & (size("children") == 1)
    while True:
        groups = level.groupBy(
            "tree", call_function("div", col("rank"), lit(fanout)).alias("run")
        )
        groups = materialize(groups.agg(children.alias("children")))
        roots.append(
            groups.where(is_root).select("tree", get("children", 0), lit(len(roots)))
        )
        inner_nodes.append(groups.where(~is_root).select("children"))
        if not max_rank:
            return union_all(
                root_df.toDF("tree", "digest", "height") for root_df in roots
            ), union_all(inner_nodes)
        level = (
            groups.where(~is_root)
            .select("tree", "run", sha256_digest("children"))
            .toDF(*level.columns)
        )
        max_rank //= fanout


def _rank_to_digits(rank: Column, height: Column, fanout: int) -> Column:
    """Convert ``rank`` to ``height`` base-``fanout`` digits, most significant first; null if negative or too large."""

    def prepend_digit(acc: Column, _: Column) -> Column:
        digits = array_prepend(acc["digits"], (acc["rest"] % fanout).cast("int"))
        return struct(
            digits.alias("digits"),
            call_function("div", acc["rest"], lit(fanout)).alias("rest"),
        )

    initial = struct(
        array().cast(_ROUTE_TYPE).alias("digits"), rank.cast("long").alias("rest")
    )
    iterations = array_repeat(lit(0), height)
    return aggregate(
        iterations,
        initial,
        prepend_digit,
        lambda acc: when((rank >= 0) & (acc["rest"] == 0), acc["digits"]),
    )


def _split_route(route: Column) -> tuple[Column, Column]:
    return F.slice(route, 1, array_size(route) - 1).alias("prefix"), element_at(
        route, -1
    ).alias("digit")


def _extend_path() -> Column:
    """Append a proof step to ``path`` with the siblings before and after index ``digit`` in ``children``."""
    before = F.slice("children", 1, col("digit"))
    after = F.slice("children", col("digit") + 2, array_size("children"))
    return concat("path", array(struct(before.alias("before"), after.alias("after"))))


def _doc_id_as_long() -> Column:
    return col("doc_id").cast("long").alias("doc_id")
