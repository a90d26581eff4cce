"""Exact item co-occurrence counts, even when some baskets contain nearly all items.

Every public function takes ``members``: distinct (``basket``, ``item``) pairs of integer ids.
Baskets are split at the h-index of their sizes: at most h are large, and the rest have at most
h items. Overriding that cutoff with ``size_threshold`` does not change the result.

Only small baskets are exploded into pairs. Within a large basket, items that appear in the same
larger baskets form an equivalence class, and classes are compared instead of items. The n largest
baskets have fewer than 2**n classes in total, regardless of how many items they contain.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdshelf.functions.arithmetic import ceil_div
from holdshelf.operators.grouping import spread_by_size
from holdshelf.operators.joins import lookup, spread
from holdshelf.operators.ranking import top_n_per_group
from holdshelf.sources.workspace import materialize, materialize_with_metrics, release

_SLICE_CLASSES = 128


def _compute_h_index(basket_sizes: DataFrame) -> int:
    """Return the smallest h such that at most h baskets have more than h items."""
    num_larger = 0
    # With n membership rows there are fewer than sqrt(2n) distinct basket sizes to collect.
    for size, num_baskets in sorted(
        basket_sizes.groupBy("size").count().collect(), reverse=True
    ):
        if num_larger + num_baskets >= size:
            return max(size, num_larger)
        num_larger += num_baskets
    return num_larger


class _Baskets:
    """Basket data filtered to frequent items and split by basket size.

    ``members`` holds the membership rows of frequent items, and ``small`` those in small baskets.
    ``items`` holds each item's ``support`` and its ``large`` baskets in descending order of size.
    ``pairs`` estimates the pair count: all pairs in small baskets, plus one per large-basket row.
    """

    def __init__(
        self, members: DataFrame, min_support: int, size_threshold: int | None
    ):
        members = materialize(members, "members")
        basket_sizes = members.groupBy("basket").agg(count("*").alias("size"))
        is_large = col("size") > (size_threshold or _compute_h_index(basket_sizes))
        support = members.groupBy("item").agg(count("*").alias("support"))
        frequent_members = lookup(
            members, support.filter(col("support") >= min_support), "item"
        )
        members_with_size = lookup(
            frequent_members, basket_sizes.filter(col("size") > 1), "basket"
        )
        pair_estimate = F.sum(when(is_large, 1).otherwise(ceil_div(col("size") - 1, 2)))
        self.members, self.pairs = materialize_with_metrics(
            members_with_size, "frequent-members", coalesce(pair_estimate, lit(0))
        )
        self.small = self.members.filter(~is_large)

        large_baskets = collect_list(when(is_large, struct("size", "basket")))
        sorted_baskets = sort_array(large_baskets, asc=False)["basket"].alias("large")
        items = self.members.groupBy("item", "support").agg(sorted_baskets)
        self.items = materialize(items, "items")


def _pairs_in_small_baskets(baskets: _Baskets) -> DataFrame:
    """Return each pair with ``item`` < ``other`` once per small basket that contains both."""
    later_items = F.slice("items", col("place") + 2, F.size("items"))
    return (
        spread_by_size(baskets.small, baskets.pairs, "basket")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("place", "item"))
        .select("item", explode(later_items).alias("other"))
    )


def _build_equivalence_classes(items: DataFrame, min_support: int) -> DataFrame:
    """Assign each item an equivalence ``class`` in each large ``basket`` that contains it.

    A class is identified by that basket plus the item's larger baskets. Classes with fewer than
    ``min_support`` baskets cannot produce a frequent pair and are dropped.
    """
    return (
        items.select("*", posexplode("large").alias("place", "basket"))
        .filter(col("place") >= min_support - 1)
        .select(
            "basket",
            F.slice("large", 1, col("place") + 1).alias("class"),
            "item",
            "support",
        )
    )


def _intersection_size(left_col: str, right_col: str) -> Column:
    return F.size(array_intersect(left_col, right_col))


def _compare_classes(classes: DataFrame, other_classes: DataFrame) -> DataFrame:
    """Join each class to the ``other_classes`` in its basket and count their ``common`` baskets.

    The join key is salted to distribute a single basket's classes across many tasks.
    """
    distinct_classes = classes.select("basket", "class").distinct()
    class_counts = distinct_classes.groupBy("basket").count()
    num_salts = ceil_div(col("count"), _SLICE_CLASSES)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup(df, class_counts, "basket").withColumn("slice", salt).drop("count")
        )

    return (
        spread(
            add_salt(distinct_classes, pmod(xxhash64("class"), num_salts)),
            "basket",
            "slice",
        )
        .join(
            add_salt(other_classes, explode(sequence(lit(0), num_salts - 1))),
            ["basket", "slice"],
        )
        .withColumn("common", _intersection_size("class", "other_class"))
    )


def _all_large_pairs(items: DataFrame, min_support: int) -> DataFrame:
    """Return the pairs that share at least ``min_support`` large baskets.

    Each pair is emitted once, from the basket in which it reaches that count.
    """
    classes = _build_equivalence_classes(items, min_support)
    other_classes = classes.drop("support").toDF("basket", "other_class", "other")
    class_pairs = _compare_classes(classes, other_classes.drop("other").distinct())
    pairs = lookup(
        classes, class_pairs.filter(col("common") == min_support), ["basket", "class"]
    )
    pairs = lookup(pairs, other_classes, ["basket", "other_class"])
    return pairs.filter(col("item") < col("other")).select("item", "other")


def _top_large_pairs(items: DataFrame, min_support: int, k: int) -> DataFrame:
    """Return the pairs that could rank in an item's top ``k`` based on large baskets alone.

    Among candidates sharing the same number of baskets, those with the lowest support are the most
    similar. Each class therefore keeps only a few candidates per shared count, so the number of
    pairs grows linearly with the membership rows.
    """

    def keep_lowest_support(df: DataFrame, *group_cols: str) -> DataFrame:
        return top_n_per_group(df, group_cols, ["support", "other"], k + 1, "place")

    classes = _build_equivalence_classes(items, min_support)
    other_classes = keep_lowest_support(
        classes.toDF("basket", "other_class", "other", "support"), "other_class"
    )
    class_pairs = _compare_classes(classes, other_classes).filter(
        col("common") >= min_support
    )
    candidates = keep_lowest_support(class_pairs, "class", "common").select(
        "basket", "class", "other"
    )
    pairs = lookup(classes, candidates, ["basket", "class"])
    return pairs.filter(col("item") != col("other")).select("item", "other")


def _count_pairs(
    baskets: _Baskets, large_pairs: DataFrame, min_support: int
) -> DataFrame:
    """Count all shared baskets for small-basket pairs and ``large_pairs``.

    Pairs that reach ``min_support`` are returned in both directions.
    """
    canonical_pairs = large_pairs.select(
        least("item", "other"), greatest("item", "other"), lit(0)
    )
    # There are far fewer items than pairs, and a hash join avoids sorting the pairs.
    items = baskets.items.hint("shuffle_hash")
    pairs = (
        _pairs_in_small_baskets(baskets)
        .withColumn("shared", lit(1))
        .union(canonical_pairs)
        .transform(spread_by_size, baskets.pairs, "item", "other")
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
        .transform(lookup, items, "item")
        .transform(lookup, items.toDF("other", "other_support", "other_large"), "other")
        .withColumn(
            "shared", col("shared") + _intersection_size("large", "other_large")
        )
        .filter(col("shared") >= min_support)
    )
    cols = ("item", "other", "support", "other_support")
    swapped_cols = ("other", "item", "other_support", "support")
    reversed_pair = [
        col(source).alias(name) for source, name in zip(swapped_cols, cols, strict=True)
    ]
    return pairs.select(inline(array(struct(*cols), struct(*reversed_pair))), "shared")


def find_frequent_pairs(
    members: DataFrame, min_support: int, size_threshold: int | None = None
) -> DataFrame:
    """Return the (``item``, ``other``) pairs that share at least ``min_support`` baskets.

    Each pair appears in both directions. ``shared`` counts the baskets containing both items;
    ``support`` and ``other_support`` count the baskets containing each one.
    """
    baskets = _Baskets(members, min_support, size_threshold)
    return _count_pairs(
        baskets, _all_large_pairs(baskets.items, min_support), min_support
    )


def find_nearest_neighbours(
    members: DataFrame, k: int, min_support: int, size_threshold: int | None = None
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by the Jaccard ``similarity`` of their baskets.

    ``rank`` breaks ties by ``shared`` basket count and then by id.
    """
    baskets = _Baskets(members, min_support, size_threshold)
    large_pairs = _top_large_pairs(baskets.items, min_support, k)
    pairs = _count_pairs(baskets, large_pairs, min_support)
    similarity = col("shared") / (col("support") + col("other_support") - col("shared"))
    scored_pairs = pairs.select(
        "item", "other", "shared", similarity.alias("similarity")
    )
    order_by = [desc("similarity"), desc("shared"), "other"]
    return top_n_per_group(scored_pairs, ["item"], order_by, k, "rank")


def find_frequent_itemsets(
    members: DataFrame, min_support: int, size_threshold: int | None = None
) -> DataFrame:
    """Return every itemset of three or more ``items`` in at least ``min_support`` ``baskets``.

    Itemsets grow by one item per iteration. Each occurrence of a frequent itemset is extended only
    with items that form a frequent pair with its last item, never with the rest of its basket.
    Items are added in ascending order of support, so that a bestseller's many co-occurring items
    do not become candidates in each of its many baskets.
    """
    baskets = _Baskets(members, min_support, size_threshold)
    pairs = _count_pairs(
        baskets, _all_large_pairs(baskets.items, min_support), min_support
    )
    is_rarer = array("support", "item") < array("other_support", "other")
    extensions = materialize(
        pairs.filter(is_rarer).select(
            col("item").alias("last"), col("other").alias("item")
        ),
        "followers",
    )

    def extend_itemsets(
        prefixes: DataFrame, occurrences: DataFrame, num_candidates: int
    ) -> DataFrame:
        """Append each extension that is the last item of an occurrence in the same basket."""
        candidates = lookup(prefixes, extensions.hint("shuffle_hash"), "last").select(
            "basket", array_append("items", col("item")), "item"
        )
        # The join shuffles the candidates to match this side's partitioning.
        last_items = spread_by_size(occurrences, num_candidates, "last", "basket")
        matched = candidates.toDF(*prefixes.columns).join(
            last_items, ["last", "basket"], "left_semi"
        )
        return matched.select(prefixes.columns)

    occurrences = baskets.members.select("basket", array("item"), "item")
    occurrences, num_candidates = (
        occurrences.toDF("basket", "items", "last"),
        baskets.pairs,
    )
    prefixes, levels, to_release = (
        extend_itemsets(occurrences, occurrences, num_candidates),
        [],
        [],
    )
    while True:
        occurrences = materialize(
            extend_itemsets(prefixes, occurrences, num_candidates), "occurrences"
        )
        support = occurrences.groupBy("last", "items").agg(count("*").alias("baskets"))
        itemsets, num_itemsets = materialize_with_metrics(
            support.filter(col("baskets") >= min_support), "sets", count("*")
        )
        levels.append(itemsets)
        release(*to_release)
        to_release = [occurrences]
        # Apriori property: a frequent itemset of size k + 1 needs k + 1 frequent subsets of size k.
        if num_itemsets <= len(levels) + 2:
            release(*to_release)
            return reduce(DataFrame.unionByName, levels).drop("last")
        prefixes = lookup(occurrences, itemsets, ["last", "items"], "left_semi")
        num_candidates = (
            lookup(itemsets, extensions, "last").agg(F.sum("baskets")).first()[0] or 0
        )
