"""Sequential pattern mining over purchases, extending each prefix by one product per iteration.

Each customer's baskets are numbered chronologically and encoded as bitmaps, split into *pages* of one ``bigint`` per
product, as in Ayres et al., "Sequential Pattern Mining using a Bitmap Representation" (2002). A pattern's projection
is the set of baskets in which it can end. Joining it with the pages yields every extension by one product, either in
the last step (itemset extension) or in a new step (sequence extension). Rows have a fixed size and the page is part
of the join key, so even an account with a third of all orders is distributed across tasks without skew.

Nearly all customers have a *short history* (``is_brief``): one page with few products. Their rows store that
``history`` inline instead, so their patterns are extended within the partition and only the counts are shuffled.

Each projection is read twice, once to count the extensions and once to project the frequent ones. It therefore
excludes short-history customers with no further purchases, and patterns whose extensions cannot reach minimum support.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    inline,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tillwork.plans.joins import prepare_for_skew_join, union_all
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import PreviousValue, Sequences, RunningTotal
from tillwork.plans.skew import get_shuffle_partitions
from tillwork.schema import ORDERS
from tillwork.sources.shop import Shop

_BASKETS_PER_PAGE = 63
_BRIEF_PRODUCTS = 64
_ITEM_COLUMNS = ["customer_id", "ordered_at", "product_id"]
_PAGE = ["customer_id", "page"]
# A pattern is its ``parent`` plus one product, which starts a new step if ``opens`` and otherwise extends the last one.
_PATTERN_KEY = ["parent", "opens", "product_id"]


def frequent_purchase_sequences(
    shop: Shop, min_customers: int = 30, one_in: int = 200
) -> DataFrame:
    """Return patterns of two or more steps supported by at least ``min_customers`` and ``1 / one_in`` of all buyers.

    A basket is everything a customer ordered at one timestamp. A customer supports ``3,12>7`` if one basket contains
    3 and 12 and any later basket contains 7. ``confidence`` is the pattern's support divided by the support of
    the pattern without its last step.
    """
    orders = shop.keyed(ORDERS, "customer_id", "ordered_at").dropna()
    purchases = materialize(
        shop.order_lines.select("order_id", "product_id")
        .dropna()
        .join(orders, "order_id")
    )
    min_support, frequent_products = _get_min_support_and_frequent_products(
        purchases, min_customers, one_in
    )
    items = materialize(
        purchases.join(frequent_products, "product_id", "left_semi")
        .select(_ITEM_COLUMNS)
        .distinct(),
        replacing=purchases,
    )
    product_support = items.groupBy("product_id").agg(
        count_distinct("customer_id").alias("customer_count")
    )
    root_cols = {"parent": lit(-1).cast("bigint"), "opens": lit(True)}
    pattern_cols = {
        "pattern": col("product_id").cast("string"),
        "step_count": lit(1),
        "base": col("customer_count"),
    }
    singletons = product_support.where(
        col("customer_count") >= min_support
    ).withColumns(root_cols | pattern_cols)
    level, products = _assign_pattern_ids(
        singletons.withColumn("going_on", col("customer_count"))
    )
    pages = _build_bitmap_pages(items, products)
    histories = _build_customer_histories(pages.where("is_brief"))
    is_last = col("page") == F.max("page").over(
        Window.partitionBy("customer_id", "product_id")
    )
    pages = materialize(
        pages.where(~col("is_brief")).drop("is_brief").withColumn("is_last", is_last)
    )

    inline_matches = histories.withColumns(root_cols)
    paged_matches = pages.withColumns(root_cols)
    projections = (None, None)
    levels = [level]
    while products:
        extendable = level.where(col("going_on") >= min_support).select(
            "id", *_PATTERN_KEY
        )
        inline_projection = (
            inline_matches.join(extendable, _PATTERN_KEY)
            .where(_has_extension())
            .select("id", *_PATTERN_KEY, "baskets", "history")
        )
        updates = zip(
            (
                inline_projection,
                _projection(paged_matches.join(extendable, _PATTERN_KEY)),
            ),
            projections,
        )
        materialized = run_concurrently(
            shop.spark,
            lambda update: materialize(update[0], replacing=update[1]),
            updates,
        )
        projections = tuple(materialized.values())
        inline_matches = _extended_in_place(projections[0])
        paged_matches = _extend_paged_projection(projections[1], pages, products)
        children = _count_pattern_support(inline_matches, paged_matches, level).where(
            col("customer_count") >= min_support
        )
        level, products = _assign_pattern_ids(_named(children, level))
        levels.append(level)
    confidence = (col("customer_count") / col("base")).alias("confidence")
    sequences = union_all(levels).where(col("step_count") > 1)
    return sequences.select("pattern", "step_count", "customer_count", confidence)


def _get_min_support_and_frequent_products(
    purchases: DataFrame, min_customers: int, one_in: int
) -> tuple[int, DataFrame]:
    """Compute, in one scan, the minimum support in customers and the products with at least that many order lines."""
    counts = purchases.groupingSets(
        [["customer_id"], ["product_id"]], "customer_id", "product_id"
    ).count()
    counts = counts.observe(
        observation := Observation(), count("customer_id").alias("customers")
    )
    line_counts = materialize(
        counts.drop("customer_id").dropna().where(col("count") >= min_customers)
    )
    min_support = max(min_customers, -(-observation.get["customers"] // one_in), 1)
    return min_support, line_counts.where(col("count") >= min_support)


def _assign_pattern_ids(patterns: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the frequent patterns with an ``id``, and their last products, which are the only possible extensions.

    Regardless of data size, the product list is bounded by ``one_in`` times the mean number of products per customer.
    """
    observed = patterns.observe(
        observation := Observation(), collect_set("product_id").alias("products")
    )
    return materialize(
        observed.withColumn("id", monotonically_increasing_id())
    ), sorted(observation.get["products"])


def _build_bitmap_pages(items: DataFrame, products: list[int]) -> DataFrame:
    """Build the ``baskets`` bitmap per customer, page and product in ``products``, with the customer's ``last_page``.

    ``is_brief`` flags short-history customers.
    """
    frequent_items = items.where(col("product_id").isin(products))
    is_new_basket = ~col("ordered_at").eqNullSafe(col("previous"))
    sequences = Sequences.of(frequent_items, *_ITEM_COLUMNS).scan(
        previous=PreviousValue(col("ordered_at"))
    )
    numbered = sequences.scan(number=RunningTotal(is_new_basket.cast("int"))).rows
    page = call_function("div", col("number"), lit(_BASKETS_PER_PAGE)).alias("page")
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        (col("number") % _BASKETS_PER_PAGE).cast("int"),
    )
    bitmaps = numbered.groupBy("customer_id", page, "product_id").agg(
        bit_or(bit).alias("baskets")
    )
    bitmaps = materialize(bitmaps, replacing=items)

    last_page = F.max("page")
    is_brief = (last_page == 0) & (count("*") <= _BRIEF_PRODUCTS)
    customers = bitmaps.groupBy("customer_id").agg(
        last_page.alias("last_page"), is_brief.alias("is_brief")
    )
    return materialize(
        bitmaps.join(prepare_for_skew_join(customers), "customer_id"), replacing=bitmaps
    )


def _build_customer_histories(pages: DataFrame) -> DataFrame:
    """Return one row per short-history customer and product, with its ``baskets`` and the customer's full ``history``.

    Each history is sorted by the product's last basket, then by product id.
    """
    # Repartition explicitly: these rows are never shuffled again, and they are small relative to their compute cost.
    repartitioned = pages.repartition(
        pages.sparkSession.sparkContext.defaultParallelism, "customer_id"
    )
    sortable_entry = struct(
        length(F.bin("baskets")).alias("last"),
        struct("product_id", "baskets").alias("bought"),
    )
    customers = repartitioned.groupBy("customer_id").agg(
        sort_array(collect_list(sortable_entry))["bought"].alias("history")
    )
    return customers.select("history", inline("history"))


def _has_extension() -> Column:
    """Check whether a short-history customer supports any extension of the row's pattern.

    Checking the last history entry is enough: if any extension exists, that purchase forms one.
    """
    last_purchase = element_at("history", -1)
    is_later = last_purchase["baskets"].bitwiseAND(_above_lowest_bit("baskets")) != 0
    return is_later | (last_purchase["product_id"] > col("product_id"))


def _extended_in_place(ends: DataFrame) -> DataFrame:
    """Return the end positions of each one-product extension, with one row per supporting short-history customer."""
    prefixes = ends.select(
        "history",
        col("id").alias("parent"),
        struct(_PATTERN_KEY).alias("before"),
        col("baskets").alias("ends"),
        _above_lowest_bit("baskets").alias("after"),
    )
    return _grow_patterns(_get_extension_masks(prefixes).select("*", inline("history")))


def _projection(ends: DataFrame) -> DataFrame:
    """Return bitmaps per pattern, customer and page: baskets where it ``ends``, and those ``after`` its first match.

    Each row also covers the following pages on which the pattern does not end, through page ``until``.
    """
    page_window = Window.partitionBy("id", "customer_id").orderBy("page")
    is_first = lag("page").over(page_window).isNull()
    return ends.select(
        "id",
        *_PATTERN_KEY,
        *_PAGE,
        coalesce(lead("page").over(page_window) - 1, "last_page").alias("until"),
        col("baskets").alias("ends"),
        when(is_first, _above_lowest_bit("baskets")).otherwise(-1).alias("after"),
    )


def _extend_paged_projection(
    projection: DataFrame, pages: DataFrame, products: list[int]
) -> DataFrame:
    """Return the end positions of each one-product extension, per customer and page."""
    prefixes = projection.select(
        "customer_id",
        posexplode(sequence("page", "until")).alias("turned", "page"),
        col("id").alias("parent"),
        struct(_PATTERN_KEY).alias("before"),
        "ends",
        "after",
    )
    is_later_page = col("turned") > 0
    masks = {
        "ends": when(is_later_page, 0).otherwise(col("ends")),
        "after": when(is_later_page, -1).otherwise(col("after")),
    }
    # The join has a high fan-out, so fix the partition count to stop AQE from coalescing by input size.
    repartitioned = prefixes.withColumns(masks).repartition(
        get_shuffle_partitions(pages.sparkSession), *_PAGE
    )
    return _grow_patterns(
        _get_extension_masks(repartitioned).join(
            pages.where(col("product_id").isin(products)), _PAGE
        )
    )


def _above_lowest_bit(bitmap_col: str) -> Column:
    return col(bitmap_col).bitwiseXOR(-col(bitmap_col))


def _get_extension_masks(prefixes: DataFrame) -> DataFrame:
    """Return the non-empty ``allowed`` basket masks for sequence extensions (``opens``) and itemset extensions."""
    allowed = when(col("opens"), col("after")).otherwise(col("ends"))
    extensions = prefixes.withColumn("opens", explode(lit([True, False]))).withColumn(
        "allowed", allowed
    )
    return extensions.where(col("allowed") != 0)


def _grow_patterns(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose product is in an ``allowed`` basket. Within a step, products are added in ascending order."""
    masked = candidates.withColumn("baskets", col("baskets").bitwiseAND(col("allowed")))
    return masked.where(
        (col("baskets") != 0)
        & (col("opens") | (col("product_id") > col("before.product_id")))
    )


def _prune_candidates(candidates: DataFrame, frequent_patterns: DataFrame) -> DataFrame:
    """Apply Apriori pruning: a candidate can be frequent only if it is frequent without its second-to-last product."""
    sibling_key = (
        col("before.parent"),
        col("opens") | col("before.opens"),
        col("product_id"),
    )
    return candidates.join(
        frequent_patterns.select(struct(_PATTERN_KEY).alias("known")),
        _known_pattern_conditions(sibling_key),
        "left_semi",
    )


def _known_pattern_conditions(pattern: tuple[Column, ...]) -> list[Column]:
    return [value == col("known")[name] for name, value in zip(_PATTERN_KEY, pattern)]


def _count_pattern_support(
    inline_matches: DataFrame, paged_matches: DataFrame, frequent_patterns: DataFrame
) -> DataFrame:
    """Compute each pattern's ``customer_count`` and ``going_on``, an upper bound on the support of its extensions.

    A sequence extension matches if and only if it matches at the product's last purchase, so checking only
    that page counts each customer once.
    """
    paged_candidates = _prune_candidates(paged_matches, frequent_patterns).where(
        col("is_last") | ~col("opens")
    )
    paged_counts = paged_candidates.groupBy(
        *_PATTERN_KEY, when(~col("opens"), col("customer_id"))
    ).count()
    customer_count = when(col("opens"), col("count")).otherwise(1).alias("customers")
    inline_counts = _prune_candidates(inline_matches, frequent_patterns).select(
        *_PATTERN_KEY, lit(1), _has_extension().cast("int")
    )
    all_counts = paged_counts.select(
        *_PATTERN_KEY, customer_count, customer_count.alias("going_on")
    ).union(inline_counts)
    return all_counts.groupBy(_PATTERN_KEY).agg(
        F.sum("customers").alias("customer_count"), F.sum("going_on").alias("going_on")
    )


def _named(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Add the ``pattern`` string, ``step_count`` and ``base``, the support of the pattern without its last step."""
    is_new_step = col("opens")
    parent = col("old")
    added_product = col("product_id").cast("string")
    return children.join(
        parents.select(col("id").alias("parent"), struct("*").alias("old")), "parent"
    ).select(
        *children.columns,
        concat(
            parent["pattern"], when(is_new_step, ">").otherwise(","), added_product
        ).alias("pattern"),
        (parent["step_count"] + is_new_step.cast("int")).alias("step_count"),
        when(is_new_step, parent["customer_count"])
        .otherwise(parent["base"])
        .alias("base"),
    )
