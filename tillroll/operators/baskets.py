"""Market-basket co-occurrence: products bought in the same transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def basket_items(clean: DataFrame) -> DataFrame:
    """Distinct (transaction_id, product_id) pairs: a basket is a set of products."""
    return clean.select("transaction_id", "product_id").where(
        F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct()


def _pairs_within(items: DataFrame, basket: str, spread: int = 1) -> DataFrame:
    """(product_a, product_b, basket) for every two products of a basket, product_a < product_b.

    With ``spread`` > 1 the left items of each basket are split over that many
    buckets and the right items copied to each, so one basket's pairs are made
    by ``spread`` tasks instead of one.
    """
    if spread <= 1:
        left = items.select(basket, F.col("product_id").alias("product_a"))
        right = items.select(basket, F.col("product_id").alias("product_b"))
        keys = [basket]
    else:
        left = items.select(
            basket, F.pmod(F.xxhash64("product_id"), F.lit(spread)).alias("_bucket"),
            F.col("product_id").alias("product_a"),
        )
        right = items.select(
            basket, F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_bucket"),
            F.col("product_id").alias("product_b"),
        )
        keys = [basket, "_bucket"]
    return left.join(right, keys).where(F.col("product_a") < F.col("product_b")).select(
        "product_a", "product_b", basket
    )


def _pairs_of_gathered(baskets: DataFrame) -> DataFrame:
    """(product_a, product_b) for every two ``products`` of a row, product_a < product_b."""
    return baskets.select(F.explode("products").alias("product_a"), "products").select(
        "product_a", F.explode(F.filter("products", lambda other: other > F.col("product_a"))).alias("product_b")
    )


def _large_basket_count(pairs: DataFrame, large: DataFrame) -> DataFrame:
    """The pairs that large baskets hold, with ``_both``: ``_small`` plus the number of those baskets."""
    with_a = pairs.join(
        large.select("basket", F.col("product_id").alias("product_a")), "product_a"
    )
    both = with_a.join(
        large.select("basket", F.col("product_id").alias("product_b")), ["basket", "product_b"]
    )
    return both.groupBy("product_a", "product_b").agg((F.max("_small") + F.count(F.lit(1))).alias("_both"))


def product_pairs_bought_together(
    clean: DataFrame, min_baskets: int = 2, large_basket: int = 200, spread: int = 64
) -> DataFrame:
    """Unordered product pairs with the number of baskets holding both (at least ``min_baskets``).

    The count is exact without pairing up every product of a huge basket:

    * Baskets with at most ``large_basket`` products are gathered in one row each
      and pair their products there; each contributes a bounded number of pairs.
    * Those pairs then add the number of large baskets holding both products,
      found by joining with the large baskets' item lists.
    * A pair seen in no small basket needs ``min_baskets`` large baskets, so
      both of its products must be in that many large baskets. Only such
      products are paired inside large baskets, spread over ``spread`` tasks
      per basket. With ``min_baskets`` <= 1 every pair of a large basket is
      itself part of the result, so all of them are paired.

    Needs the session's checkpoint directory (see ``tillroll.session.work_root``).
    """
    items = basket_items(clean)
    sized = items.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("transaction_id")))
    # The baskets feed every branch below; they are materialized once in the session's
    # checkpoint directory so the sales are not re-read for each branch. A large basket
    # keeps one row per product, so no row grows with it.
    large_item = F.when(F.col("_n") > large_basket, F.col("product_id")).alias("large_item")
    gathered = (
        sized.groupBy("transaction_id", large_item).agg(F.collect_list("product_id").alias("products"))
        .checkpoint(eager=True)
    )
    large = gathered.where(F.col("large_item").isNotNull()).select(
        F.col("transaction_id").alias("basket"), F.col("large_item").alias("product_id")
    )

    # All uses below need ``_small`` too, so that they share one shuffle of the pairs.
    small_counts = (
        _pairs_of_gathered(gathered.where(F.col("large_item").isNull()))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("_small"))
    )
    seen = small_counts.join(
        _large_basket_count(small_counts, large),
        ["product_a", "product_b"],
        "left",
    ).select("product_a", "product_b", F.coalesce("_both", small_counts["_small"]).alias("baskets"))

    frequent = large.groupBy("product_id").agg(F.count(F.lit(1)).alias("_k")).where(
        F.col("_k") >= max(min_baskets, 1)
    )
    pruned = large.join(frequent.select("product_id"), "product_id", "left_semi")
    only_large = (
        _pairs_within(pruned, "basket", spread)
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .join(small_counts, ["product_a", "product_b"], "left").where(F.col("_small").isNull()).drop("_small")
    )
    return seen.unionByName(only_large).where(F.col("baskets") >= F.lit(min_baskets))
