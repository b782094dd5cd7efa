"""Source and data-steward audits: duplicates, ambiguous names, variants, re-landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.functions.text import fold_name, strip_space
from crumbline.operators.namegroups import name_group_map
from crumbline.plans.model import Model
from crumbline.tables import RawTables


def _duplicate_ids(df: DataFrame, table_name: str, id_col: str) -> DataFrame:
    """Ids held by two or more rows, with how many distinct versions the copies have."""
    payload = [c for c in df.columns if c != "src_pos"]
    grouped = df.groupBy(F.col(id_col).cast("string").alias("id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*payload)).alias("versions"),
        F.min("src_pos").alias("kept_src_pos"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.lit(table_name).alias("table_name"),
        "id",
        F.col("copies").cast("long").alias("copies"),
        F.col("versions").cast("long").alias("versions"),
        F.col("kept_src_pos").cast("long").alias("kept_src_pos"),
    )


def duplicate_key_report(raw: RawTables) -> DataFrame:
    """Ids repeated within the product, customer and membership exports."""
    return (
        _duplicate_ids(raw.menu_rows, "menu_rows", "item_id")
        .unionByName(_duplicate_ids(raw.customer_records, "customer_records", "id"))
        .unionByName(_duplicate_ids(raw.membership_records, "membership_records", "id"))
    )


def ambiguous_customer_names(model: Model) -> DataFrame:
    """Exact customer names held by several ids, with the override that settles them."""
    per_name = model.customers.groupBy("customer_name").agg(
        F.count_distinct("customer_id").alias("id_count"),
        F.count_distinct(F.when(F.col("is_deleted") == F.lit(False), F.col("customer_id"))).alias("active_ids"),
        F.collect_set("customer_id").alias("_ids"),
    ).where(F.col("id_count") >= 2)
    pins = model.curated.overrides.select(
        F.col("cliente_nome").alias("customer_name"), F.col("cliente_id").alias("pinned_id")
    )
    joined = per_name.join(pins, "customer_name", "left")
    return joined.select(
        "customer_name",
        F.col("id_count").cast("long").alias("id_count"),
        F.col("active_ids").cast("long").alias("active_ids"),
        "pinned_id",
        F.coalesce(F.array_contains("_ids", F.col("pinned_id")), F.lit(False)).alias("resolvable"),
    )


def sale_name_variants(raw: RawTables, model: Model) -> DataFrame:
    """Sale names that miss exact lookup only by case or accents, with how often they occur.

    Sale rows are reduced to counts per distinct stripped name first; the
    collated comparison then runs between two name lists, never per sale.
    """
    rows = raw.sale_rows.select("page_id", "row_pos", "cliente").dropDuplicates(["page_id", "row_pos"])
    names = (
        rows.select(strip_space("cliente").alias("sale_name"))
        .where(F.col("sale_name").isNotNull() & (F.col("sale_name") != ""))
        .groupBy("sale_name")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = model.customers.select(F.col("customer_name").alias("_known")).distinct()
    unmatched = names.join(known, F.col("sale_name") == F.col("_known"), "left_anti")
    variants = unmatched.join(known, fold_name("sale_name") == fold_name("_known"))
    return variants.groupBy("sale_name").agg(
        F.first("row_count").cast("long").alias("row_count"),
        F.count_distinct("_known").cast("long").alias("candidate_names"),
    )


def folded_name_collisions(model: Model) -> DataFrame:
    """Name groups that merge two or more distinct exact customer name spellings."""
    groups = name_group_map(model.customers, "customer_name").withColumnRenamed("name", "customer_name")
    keyed = model.customers.join(groups, "customer_name")
    agg = keyed.groupBy("group_key").agg(
        F.min("customer_name").alias("shown_name"),
        F.count_distinct("customer_name").alias("spellings"),
        F.count_distinct("customer_id").alias("customer_ids"),
    )
    return agg.where(F.col("spellings") >= 2).select(
        "shown_name", F.col("spellings").cast("long").alias("spellings"), F.col("customer_ids").cast("long").alias("customer_ids")
    )


def shared_product_names(model: Model) -> DataFrame:
    """Product name groups used by several product ids, with their price range."""
    products = model.curated.products
    groups = name_group_map(products, "product_name").withColumnRenamed("name", "product_name")
    keyed = products.join(groups, "product_name")
    agg = keyed.groupBy("group_key").agg(
        F.min("product_name").alias("product_name"),
        F.count_distinct("product_id").alias("product_ids"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return agg.where(F.col("product_ids") >= 2).select(
        "product_name", F.col("product_ids").cast("long").alias("product_ids"), "min_price", "max_price"
    )


def relanded_pages(sale_rows: DataFrame, sale_pages: DataFrame) -> DataFrame:
    """Pages landed more than once, in the sales history and in the arriving pages."""
    page_copies = sale_pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    row_copies = (
        sale_rows.groupBy("page_id", "row_pos")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("page_id")
        .agg(F.max("n").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return row_copies.select(F.lit("sale_rows").alias("table_name"), "page_id", F.col("copies").cast("long").alias("copies")).unionByName(
        page_copies.select(F.lit("sale_pages").alias("table_name"), "page_id", F.col("copies").cast("long").alias("copies"))
    )
