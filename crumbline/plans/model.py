"""Shared report inputs derived once from the curated tables.

Everything here except ``sales`` is dimension-sized: one row per product,
per distinct customer name or per name group.  Reports join these small
tables onto aggregates of the sales table, so the sales rows themselves
are only ever scanned, filtered and hash-aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.functions.money import BONUS_PRODUCT
from crumbline.operators.namegroups import name_group_map, name_matches
from crumbline.plans.curation import Curated


def _keep(df: DataFrame) -> DataFrame:
    """Cache a dimension-sized table that many reports reuse.

    Only small tables are cached; losing a cached block just recomputes it
    from its (deterministic) plan.
    """
    return df.persist()


@dataclass
class Model:
    """Curated tables plus the lookup tables the reports share."""

    curated: Curated

    @property
    def sales(self) -> DataFrame:
        return self.curated.sales_table

    @cached_property
    def customers(self) -> DataFrame:
        return _keep(self.curated.customers)

    @cached_property
    def memberships(self) -> DataFrame:
        return _keep(self.curated.memberships)

    @cached_property
    def products(self) -> DataFrame:
        """Products with ``is_bonus``, ``product_key`` (name group) and ``product_shown``.

        ``product_shown`` is the smallest spelling, in code-point order,
        among the group's products that were sold at least once (falling
        back to all of the group's products).
        """
        products = _keep(self.curated.products)
        keys = name_group_map(products, "product_name").withColumnRenamed("name", "product_name")
        sold = self.sales.select("product_id").distinct().withColumn("_sold", F.lit(True))
        dim = products.join(keys, "product_name", "left").join(sold, "product_id", "left")
        shown = dim.groupBy("group_key").agg(
            F.coalesce(F.min(F.when(F.col("_sold"), F.col("product_name"))), F.min("product_name")).alias(
                "product_shown"
            )
        )
        out = dim.join(shown, "group_key", "left").select(
            "product_id",
            "product_name",
            "price",
            F.coalesce(name_matches("product_name", BONUS_PRODUCT), F.lit(False)).alias("is_bonus"),
            F.col("group_key").alias("product_key"),
            "product_shown",
        )
        return _keep(out)

    @cached_property
    def customer_name_groups(self) -> DataFrame:
        """``(name, group_key)`` for every distinct curated customer name."""
        return _keep(name_group_map(self.customers, "customer_name"))

    @cached_property
    def sale_names(self) -> DataFrame:
        """``(customer_name, group_key, shown_name)`` for each distinct name in sales.

        ``shown_name`` is the group's smallest spelling among the names that
        occur in sales.
        """
        names = self.sales.select("customer_name").distinct()
        keyed = names.join(
            self.customer_name_groups.withColumnRenamed("name", "customer_name"), "customer_name"
        )
        shown = keyed.groupBy("group_key").agg(F.min("customer_name").alias("shown_name"))
        return _keep(keyed.join(shown, "group_key"))

    @cached_property
    def group_shown(self) -> DataFrame:
        """``(group_key, shown_name)``, one row per name group seen in sales."""
        return _keep(self.sale_names.select("group_key", "shown_name").distinct())

    @cached_property
    def latest_sale(self):
        """The largest ``sold_at`` over all sales (a single value), or None."""
        return self.sales.agg(F.max("sold_at").alias("m")).first()["m"]

    @cached_property
    def group_first_sale(self) -> DataFrame:
        """``(shown_name, first_at)``: earliest non-null sale time per name group."""
        per_name = self.sales.groupBy("customer_name").agg(F.min("sold_at").alias("first_at"))
        grouped = per_name.join(self.sale_names.select("customer_name", "shown_name"), "customer_name")
        return _keep(grouped.groupBy("shown_name").agg(F.min("first_at").alias("first_at")))

    def priced_sales(self) -> DataFrame:
        """Sales with ``price``, ``is_bonus`` and product naming (left join)."""
        return self.sales.join(
            self.products.select("product_id", "product_name", "price", "is_bonus", "product_key", "product_shown"),
            "product_id",
            "left",
        )

    def counted_sales(self, *keys: str) -> DataFrame:
        """Sales counted in ``n`` by ``keys`` and product, then priced.

        Counting comes first, so that a customer with a large share of all
        sales shrinks on every mapper before any row is joined or shuffled.
        """
        counted = self.sales.groupBy(*keys, "product_id").agg(F.count(F.lit(1)).alias("n"))
        return counted.join(self.products, "product_id", "left")

    def with_names(self, per_customer: DataFrame) -> DataFrame:
        """Add ``customer_name`` to rows per ``customer_id`` found in sales.

        A sale's name is exactly that of its customer, so reports by id leave it
        out while they group sales: text would make them sort every sale.
        """
        return per_customer.join(self.customers.select("customer_id", "customer_name"), "customer_id")

    @cached_property
    def member_starts(self) -> DataFrame:
        """``(group_key, started_at)`` for every curated membership, by its customer's name group.

        Deleted customers and ended memberships are included.
        """
        named = self.memberships.join(self.customers.select("customer_id", "customer_name"), "customer_id")
        return _keep(
            named.join(self.customer_name_groups.withColumnRenamed("name", "customer_name"), "customer_name").select(
                "group_key", "started_at"
            )
        )

    @cached_property
    def first_start_by_id(self) -> DataFrame:
        """``(customer_id, first_start)``: earliest membership start per customer id."""
        return _keep(self.memberships.groupBy("customer_id").agg(F.min("started_at").alias("first_start")))
