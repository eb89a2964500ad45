"""Exact frequent itemset mining for baskets of any size.

Both operators expect one row per distinct ``basket`` and ``item``, and scan the input several times.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daybook.operators.skew import find_hot_keys, salted_join
from daybook.session import checkpoint

LARGE_BASKET_THRESHOLD = 64


def find_frequent_pairs(
    basket_items_df: DataFrame,
    min_baskets: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find pairs ``item_a < item_b`` in at least ``min_baskets`` baskets, with pair and item counts.

    Prefix filtering avoids exploding a large basket into all of its pairs: two items that share n
    baskets must share one that is not among the n - 1 largest of either item. Those baskets are
    deferred for each item, candidates are generated from the remaining ones, and the few deferred
    baskets are then probed for each candidate.
    """
    sizes_df = basket_items_df.groupBy("basket").agg(count("*").alias("size"))
    sized_df = checkpoint(
        salted_join(
            basket_items_df,
            sizes_df.filter(col("size") > size_threshold),
            ["basket"],
            "left",
        )
    )
    large_basket_items_df = sized_df.filter(col("size").isNotNull())

    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred_df = (
        large_basket_items_df.withColumn("rank", row_number().over(size_window))
        .filter(col("rank") < min_baskets)
        .groupBy("item")
        .agg(sort_array(collect_list("basket")).alias("aside"))
    )
    items_df = checkpoint(
        _find_frequent_items(basket_items_df, min_baskets)
        .join(deferred_df, "item", "left")
        .withColumn("aside", coalesce("aside", array()))
    )
    prefix_df = salted_join(sized_df, items_df, ["item"]).filter(
        ~array_contains("aside", col("basket"))
    )
    pair_counts_df = checkpoint(
        _count_pairs(checkpoint(prefix_df), size_threshold, min_baskets)
    )
    candidates_df = pair_counts_df
    for side in "ab":
        side_items_df = items_df.toDF(*[f"{name}_{side}" for name in items_df.columns])
        join_keys = [f"item_{side}"]
        candidates_df = salted_join(
            candidates_df,
            side_items_df,
            join_keys,
            hot=find_hot_keys(pair_counts_df, join_keys),
        )
    candidates_df = checkpoint(candidates_df)

    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b"]
    matches_df = probe_baskets(candidates_df, large_basket_items_df).select(
        *pair_cols, lit(1)
    )
    return (
        candidates_df.select(*pair_cols, "counted")
        .union(matches_df)
        .groupBy(*pair_cols)
        .agg(F.sum("counted").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def probe_baskets(candidates_df: DataFrame, basket_items_df: DataFrame) -> DataFrame:
    """Return each candidate pair once per basket that is deferred for one item and contains the other.

    All pairs with a popular item probe the same basket and item, which creates a hot join key.
    """
    contains_a = array_contains("aside_a", col("basket"))
    probes_df = candidates_df.withColumn(
        "basket", explode(array_union("aside_a", "aside_b"))
    )
    lookup_item = when(contains_a, col("item_b")).otherwise(col("item_a"))
    return salted_join(
        probes_df.withColumn("item", lookup_item),
        basket_items_df,
        ["basket", "item"],
        "left_semi",
    )


def find_frequent_itemsets(
    basket_items_df: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find itemsets (sorted ``items``) of size 2 to ``max_size`` in at least ``min_baskets`` baskets.

    Itemsets grow one item at a time. Each basket is projected to a frequent prefix and a ``tail`` of
    later items that extend it to a frequent itemset, so infrequent itemsets are never expanded. A
    tail contains only frequent items, and the number of those is at most the mean basket size
    divided by the minimum support (as a fraction of all baskets).

    MLlib's FP-growth has no size limit: a few baskets sharing 40 items would produce 2^40 itemsets.
    """
    frequent_items_df = _find_frequent_items(basket_items_df, min_baskets).select(
        "item"
    )
    projected_df = (
        salted_join(basket_items_df, frequent_items_df, ["item"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("tail"))
        .select(F.slice("tail", 1, 0).alias("items"), "tail", lit(1).alias("baskets"))
    )
    level_dfs = []
    for size in range(2, max_size + 1):
        extended_df = checkpoint(_extend_itemsets(projected_df))
        extensions_df = checkpoint(
            extended_df.select("items", explode("tail").alias("item"), "baskets")
            .groupBy("items", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )
        level_dfs.append(extensions_df)
        if size < max_size:
            allowed_df = extensions_df.groupBy("items").agg(
                collect_list("item").alias("allowed")
            )
            projected_df = salted_join(extended_df, allowed_df, ["items"]).withColumn(
                "tail", array_intersect("tail", "allowed")
            )
    return reduce(DataFrame.unionByName, level_dfs).select(
        array_append("items", col("item")).alias("items"), "baskets"
    )


def _find_frequent_items(basket_items_df: DataFrame, min_baskets: int) -> DataFrame:
    counts_df = basket_items_df.groupBy("item").agg(count("*").alias("baskets"))
    return counts_df.filter(col("baskets") >= min_baskets)


def _count_pairs(
    prefix_df: DataFrame, size_threshold: int, min_baskets: int
) -> DataFrame:
    """Count co-occurrences, pruning pairs that cannot reach ``min_baskets`` even with deferred baskets.

    Large baskets are salted across several join keys.
    """
    entry = struct("item", F.size("aside").alias("aside"))
    num_salts = coalesce(ceil(col("size") / size_threshold), lit(1))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    item_salt = pmod(xxhash64("item"), num_salts)
    left_df = prefix_df.select("basket", all_salts.alias("part"), entry.alias("a"))
    right_df = prefix_df.select("basket", item_salt.alias("part"), entry.alias("b"))
    return (
        left_df.join(right_df, ["basket", "part"])
        .filter(col("a.item") < col("b.item"))
        .groupBy(col("a.item").alias("item_a"), col("b.item").alias("item_b"))
        .agg(count("*").alias("counted"), expr("max(a.aside + b.aside) AS unchecked"))
        .filter(col("counted") + col("unchecked") >= min_baskets)
        .drop("unchecked")
    )


def _extend_itemsets(projected_df: DataFrame) -> DataFrame:
    """Extend each itemset by each tail item, keep later items as the new tail, and merge duplicates."""
    all_but_last = F.slice("tail", 1, F.size("tail") - 1)
    return (
        projected_df.filter(F.size("tail") > 1)
        .select("*", posexplode(all_but_last).alias("index", "item"))
        .groupBy(
            array_append("items", col("item")).alias("items"),
            F.slice("tail", col("index") + 2, F.size("tail")).alias("tail"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
