"""Test the distributed operators against brute-force results on synthetic skewed data."""

import itertools
import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from daybook.operators import bloom, components
from daybook.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    probe_baskets,
)
from daybook.operators.bloom import BloomTable
from daybook.operators.ordered import compute_exact_medians, walk, walk_in_slices
from daybook.operators.sampling import sample_per_group
from daybook.operators.skew import find_hot_keys, salted_join
from daybook.plans.quality.linked_customers import link_customers
from tests.comparing import assert_same_rows, to_multiset


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_at_scale, how):
    keys = ["hot"] * 50 + [None] * 30 + ["hot and unknown"] * 20 + list("aabcxy")
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("z", 3), (None, 4)], "key string, n int"
    )
    assert len(find_hot_keys(df, ["key"]).hashes) == 3
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("id")
    df = spark.range(100_000, numPartitions=32).select(key)
    lookup_df = spark.range(-1, 100_000).hint("merge")
    assert largest_partition_share(df.join(lookup_df, "id")) > 0.5
    assert largest_partition_share(salted_join(df, lookup_df, ["id"])) < 0.1


@pytest.mark.parametrize("keys", [["key"], []])
def test_walk_in_slices_matches_single_window(spark, configure, keys):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    df = spark.createDataFrame(
        [
            (
                rng.choice(["hot"] * 6 + [None, None, f"k{position % 20}"]),
                position,
                Decimal(rng.randrange(-99, 99)).scaleb(-12),
                rng.choice([None, "x", "y"]),
            )
            for position in range(300)
        ],
        "key string, place int, amount decimal(38,12), label string",
    )
    args = (df, keys, [desc("place")], ["amount", "place"], ["label"])
    assert_same_rows(walk_in_slices(*args), walk(*args))


def test_exact_medians_match_statistics_median(spark, as_at_scale):
    rng = random.Random(0)
    groups = {f"k{size}": rng.choices(range(8), k=size) for size in range(1, 12)}
    groups |= {"hot": list(range(400)), "halves": [1] * 5 + [4] * 5}
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = compute_exact_medians(
        spark.createDataFrame(rows, "key string, value int"), ["key"], "value"
    )
    assert set(medians_df.collect()) == {
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    }


def test_link_customers_finds_connected_components(
    spark, as_at_scale, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    monkeypatch.setattr(components, "ARROW_BATCHES_AT_ONCE", 2)
    ids = [f"{letter}{number}" for letter in "Ccｃ𝐂" for number in range(40)]
    random.Random(0).shuffle(ids)
    chain = ids[:70]
    star = ids[70:110]
    clique = ids[110:150]
    isolated = ids[150:]
    orders = [*itertools.pairwise(chain), *([star[0], leaf] for leaf in star), clique]
    orders += [[customer, customer, None] for customer in isolated]
    rows = [
        (str(order_id), customer)
        for order_id, customers in enumerate(orders)
        for customer in customers
    ]
    rows += [(None, chain[0]), (None, star[0])]

    linked_df = link_customers(
        spark.createDataFrame(rows, "order_id string, customer_id string")
    )
    groups = [chain, star, clique, *([customer] for customer in isolated)]
    assert to_multiset(linked_df) == {
        (customer, min(group), len(group)): 1 for group in groups for customer in group
    }


def generate_skewed_baskets() -> list[set[int]]:
    rng = random.Random(0)
    sizes = [1, 2, 3, 4] * 30 + [8, 9, 12, 12, 15, 20]
    popularity = [1 / rank for rank in range(1, 31)]
    return [
        set(range(30)),
        *(set(rng.choices(range(30), popularity, k=size)) for size in sizes),
    ]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket int, item int").coalesce(3)


def subset_counts(baskets, size: int) -> Counter:
    subsets = (itertools.combinations(sorted(basket), size) for basket in baskets)
    return Counter(itertools.chain.from_iterable(subsets))


@pytest.mark.parametrize(("min_baskets", "wide"), [(1, 4), (3, 4), (4, 1)])
def test_frequent_pairs_match_brute_force(spark, as_at_scale, min_baskets, wide):
    baskets = generate_skewed_baskets()
    item_counts = subset_counts(baskets, 1)
    assert to_multiset(
        find_frequent_pairs(make_basket_items_df(spark, baskets), min_baskets, wide)
    ) == {
        (a, b, item_counts[a,], item_counts[b,], count): 1
        for (a, b), count in subset_counts(baskets, 2).items()
        if count >= min_baskets
    }


def test_large_baskets_are_counted_without_pair_explosion(spark):
    """Enumerating all pairs in either of the two large baskets would produce five billion rows."""
    item = col("id").alias("item")
    item_count = 100_000
    basket = explode(array(lit(-1), lit(-2), floor(col("id") / 2))).alias("basket")
    pairs_df = find_frequent_pairs(spark.range(item_count).select(basket, item), 3)
    assert pairs_df.groupBy(
        col("item_b") - col("item_a"), "baskets"
    ).count().collect() == [(1, 3, item_count // 2)]


def test_probe_baskets_spreads_hot_item_across_partitions(
    spark, as_at_scale, configure
):
    configure("spark.sql.shuffle.partitions", 16)
    candidates_df = spark.range(1, 2000, numPartitions=16).selectExpr(
        "0L AS item_a",
        "id AS item_b",
        "slice(array(-1), 1, 0) AS aside_a",
        "array(-1) AS aside_b",
    )
    large_basket_df = spark.range(2000).selectExpr("-1 AS basket", "id AS item")
    assert largest_partition_share(probe_baskets(candidates_df, large_basket_df)) < 0.3


def test_hot_key_threshold_scales_with_shuffle_partitions(
    spark, as_at_scale, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", True)
    df = spark.range(1500 * 20, numPartitions=2).selectExpr("id % 1500 AS key")
    assert not find_hot_keys(df, ["key"]).hashes
    configure("spark.sql.shuffle.partitions", 400)
    assert len(find_hot_keys(df, ["key"]).hashes) == 1500


def test_frequent_itemsets_match_brute_force(spark, as_at_scale):
    baskets = generate_skewed_baskets()
    expected = {
        (itemset, count): 1
        for size in (2, 3, 4)
        for itemset, count in subset_counts(baskets, size).items()
        if count >= 3
    }
    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4}
    assert (
        to_multiset(find_frequent_itemsets(make_basket_items_df(spark, baskets), 3, 4))
        == expected
    )


@pytest.mark.parametrize("broadcast_blocks", [0, 10**6])
def test_bloom_filter_has_few_false_positives_and_no_false_negatives(
    spark, tmp_path, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    keys_df = spark.range(60_000).withColumn("key", format_string("K%d", "id"))
    BloomTable.build(keys_df.filter("id < 20000"), "key", 20_000).save(str(tmp_path))
    unknown_df = BloomTable.load(spark, str(tmp_path)).unknown(keys_df, "key")
    min_id, count = unknown_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 20_000 and count >= 40_000 * 0.999


def test_sample_per_group_is_uniform(spark):
    """Each of the 1,000 groups contains six copies of row 0 and one copy each of rows 1 to 4."""
    df = spark.range(10_000).selectExpr(
        "id div 10 AS group", "greatest(id % 10 - 5, 0) AS row"
    )
    sample_counts = Counter(
        row.row for row in sample_per_group(df, ["group"], 3, seed=1).collect()
    )
    assert sample_counts == pytest.approx(
        {0: 1800, 1: 300, 2: 300, 3: 300, 4: 300}, abs=60
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).selectExpr("id < 2 AS group", "id % 99 AS row")
    sample = to_multiset(sample_per_group(df, ["group"], 5, seed=1))
    assert sorted(
        (group, sample_no, population) for group, _, sample_no, population in sample
    ) == [
        *((False, sample_no, 498) for sample_no in range(1, 6)),
        *((True, sample_no, 2) for sample_no in range(1, 3)),
    ]
    assert (
        to_multiset(sample_per_group(df.repartition(7), ["group"], 5, seed=1)) == sample
    )
    assert to_multiset(sample_per_group(df, ["group"], 5, seed=2)) != sample
