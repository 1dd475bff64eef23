"""Exact detection of item pairs that share at least two baskets, without enumerating all pairs in large baskets.

Each basket-item membership is expanded from its lower-degree side, following the degree ordering in
Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms" (1985):

* An item is paired with less frequent items only in baskets that are small, or no larger than the
  item's frequency (the number of baskets containing it). This gives direct co-occurrence counts.
* The item's remaining, *oversized* baskets are collected into a list without generating pairs. Each
  basket's size exceeds the list's length, so that length is below the square root of the total membership
  count. Co-occurrences in these baskets are counted by intersecting the two items' lists.

Even a basket containing a third of all rows is processed in roughly linear time, and no pairs are missed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from orderlens.operators.joins import join_lookup, union_all
from orderlens.storage.scratch import stage

MAX_SMALL_BASKET_SIZE = 16


class Baskets:
    """Co-occurrence analysis over the distinct, non-null ``(basket_col, item_col)`` pairs in ``rows``."""

    def __init__(
        self,
        rows: DataFrame,
        basket_col: str,
        item_col: str,
        max_small_size: int = MAX_SMALL_BASKET_SIZE,
    ) -> None:
        self.memberships = stage(
            rows.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
        )
        self._oversized = col("size") > greatest("baskets", lit(max_small_size))

    def count(self) -> int:
        return self.memberships.select("basket").distinct().count()

    def items(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        return self.memberships.groupBy("item").agg(F.count("*").alias("baskets"))

    def repeated_pairs(self) -> DataFrame:
        """Return all pairs ``item_a < item_b`` that share at least two baskets, with the count in ``together``."""
        basket_pairs = self._list_overlaps()
        list_members = self._lists.select("list", "item")
        oversized_candidates = (
            basket_pairs.withColumnRenamed("list", "list_a")
            .join(basket_pairs.withColumnRenamed("list", "list_b"), ["one", "other"])
            .filter(col("list_a") <= col("list_b"))
            .select("list_a", "list_b")
            .distinct()
            .join(list_members.toDF("list_a", "item_a"), "list_a")
            .join(list_members.toDF("list_b", "item_b"), "list_b")
            .filter(col("item_a") != col("item_b"))
            .select("item_a", "item_b", lit(0).alias("direct"))
        )
        return self._repeated(union_all([self._meetings(), oversized_candidates]))

    def repeated_links(self) -> DataFrame:
        """Return a subset of the repeated pairs with the same connected components, avoiding quadratic output."""
        basket_pairs = self._list_overlaps()
        hubs = basket_pairs.groupBy("one", "other").agg(F.min("list").alias("hub"))
        edge_dfs = (
            self._repeated(self._meetings()).select("item_a", "item_b"),
            join_lookup(basket_pairs, hubs, ["one", "other"], "inner").select(
                "hub", "list"
            ),
            self._lists.filter(size("oversized") > 1).select("list", "item"),
        )
        return union_all(df.toDF("item_a", "item_b") for df in edge_dfs)

    @cached_property
    def _graded(self) -> DataFrame:
        """Memberships that can be part of a repeated pair, annotated with basket size and item frequency."""
        basket_sizes = (
            self.memberships.groupBy("basket")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > 1)
        )
        with_sizes = join_lookup(self.memberships, basket_sizes, ["basket"], "inner")
        return stage(
            join_lookup(
                with_sizes, self.items().filter(col("baskets") > 1), ["item"], "inner"
            )
        )

    @cached_property
    def _lists(self) -> DataFrame:
        """Oversized baskets per item. Items with identical lists use their minimum item as a shared ``list`` ID."""
        sorted_baskets = sort_array(collect_list("basket")).alias("oversized")
        lists = self._graded.filter(self._oversized).groupBy("item").agg(sorted_baskets)
        return stage(
            join_lookup(
                lists,
                lists.groupBy("oversized").agg(F.min("item").alias("list")),
                ["oversized"],
            )
        )

    def _list_overlaps(self) -> DataFrame:
        """Explode each list into its basket pairs, the join key for finding lists that share two baskets."""
        subsequent_baskets = F.filter("oversized", lambda basket: basket > col("one"))
        return (
            self._lists.filter(col("item") == col("list"))
            .select("list", "oversized", explode("oversized").alias("one"))
            .select("list", "one", explode(subsequent_baskets).alias("other"))
            # Force a sort-merge join: the planner would otherwise broadcast based on the pre-explode size.
            .hint("merge")
        )

    def _meetings(self) -> DataFrame:
        """Return one row per co-occurrence of an item with a less frequent one in a non-oversized basket."""
        rank = struct("baskets", "item")
        probe_items = self._graded.filter(~self._oversized).select(
            "basket", rank.alias("seeker")
        )
        return (
            probe_items.join(
                self._graded.select("basket", rank.alias("partner")), "basket"
            )
            .filter(col("partner") < col("seeker"))
            .select("seeker.item", "partner.item", lit(1))
            .toDF("item_a", "item_b", "direct")
        )

    def _repeated(self, candidates: DataFrame) -> DataFrame:
        pair_key = least("item_a", "item_b").alias("item_a"), greatest(
            "item_a", "item_b"
        ).alias("item_b")
        pairs = candidates.groupBy(*pair_key).agg(F.sum("direct").alias("direct"))
        for side in ("a", "b"):
            lists = self._lists.select("item", "oversized").toDF(
                f"item_{side}", f"oversized_{side}"
            )
            pairs = pairs.join(lists, f"item_{side}", "left")
        support = col("direct") + coalesce(
            array_size(array_intersect("oversized_a", "oversized_b")), lit(0)
        )
        return pairs.select("item_a", "item_b", support.alias("together")).filter(
            col("together") > 1
        )
