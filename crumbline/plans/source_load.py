"""End-to-end loads: read the exports from files or fetch them by URL, curate, check, publish.

The product list comes from CSV files, customers and memberships from
JSON array documents, overrides from a Parquet table, and the sales
history from exported HTML pages, whose first tables become the raw sale
rows.  The curated tables are then published with the same gate or
quarantine semantics as the table-based loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.operators.contracts import conform
from crumbline.plans import loading
from crumbline.plans.curation import curate
from crumbline.session import scratch_path
from crumbline.sources.html_tables import extract_sale_pages
from crumbline.sources.http_landing import land_payloads
from crumbline.sources.json_arrays import CUSTOMER_RECORD, parse_json_arrays, read_json_arrays
from crumbline.sources.menu_csv import read_menu_csv
from crumbline.tables import IDENTITY_OVERRIDES, SALE_PAGES, RawTables

MEMBERSHIP_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cliente_id", T.LongType()),
    T.StructField("dt_inicio_assinatura", T.StringType()),
    T.StructField("dt_fim_assinatura", T.StringType()),
])


def raw_from_sources(
    spark: SparkSession,
    menu_csv: str,
    customers_json: str,
    memberships_json: str,
    overrides_parquet: str,
    sales_pages_parquet: str,
) -> RawTables:
    """Raw tables built from the source exports."""
    pages = spark.read.schema(SALE_PAGES).parquet(sales_pages_parquet)
    sale_rows: DataFrame = extract_sale_pages(pages)
    overrides = conform(spark.read.parquet(overrides_parquet), IDENTITY_OVERRIDES)
    return RawTables(
        menu_rows=read_menu_csv(spark, menu_csv),
        customer_records=read_json_arrays(spark, customers_json, CUSTOMER_RECORD),
        membership_records=read_json_arrays(spark, memberships_json, MEMBERSHIP_RECORD),
        identity_overrides=overrides,
        sale_rows=sale_rows,
    )


def load_from_sources(
    spark: SparkSession,
    menu_csv: str,
    customers_json: str,
    memberships_json: str,
    overrides_parquet: str,
    sales_pages_parquet: str,
    target: str,
    quarantine: bool = False,
) -> DataFrame:
    """Read every source, curate, and publish to ``target``.

    With ``quarantine`` the valid rows and the quarantine are always
    published (returns row counts); otherwise the load is gated on every
    rule passing (returns the check rows).
    """
    raw = raw_from_sources(spark, menu_csv, customers_json, memberships_json, overrides_parquet, sales_pages_parquet)
    curated = curate(raw)
    if quarantine:
        return loading.load_with_quarantine(spark, curated, target)
    return loading.load_bakery_tables(spark, curated, target)


def raw_from_urls(spark: SparkSession, urls: DataFrame, menu_csv: str, overrides: DataFrame) -> RawTables:
    """Raw tables from documents fetched by URL, the product files and the overrides.

    ``urls`` has one row per document: ``kind`` (``customers``,
    ``memberships`` or ``sales``), ``doc_id`` and ``url``.  Documents of
    customers and memberships are JSON arrays read in order of ``doc_id``;
    those of sales are HTML pages whose ``doc_id`` is the page id.  Every
    document is fetched once, here, and kept in the shared folder.  An unknown
    kind, an error status or an unreachable URL fails the load.
    """
    known = F.col("kind").isin("customers", "memberships", "sales")
    checked = urls.withColumn("kind", F.when(known, F.col("kind")).otherwise(F.raise_error(F.concat(F.lit("unknown kind of document: "), F.coalesce("kind", F.lit("null"))))))
    landed = land_payloads(spark, checked, scratch_path(spark, "landed"), keys=["kind", "doc_id"])
    of_kind = lambda kind: landed.where(F.col("kind") == kind)
    pages = of_kind("sales").select(F.col("doc_id").alias("page_id"), F.localtimestamp().alias("fetched_at"), F.col("body").alias("html"))
    return RawTables(
        menu_rows=read_menu_csv(spark, menu_csv),
        customer_records=parse_json_arrays(of_kind("customers"), "doc_id", "body", CUSTOMER_RECORD),
        membership_records=parse_json_arrays(of_kind("memberships"), "doc_id", "body", MEMBERSHIP_RECORD),
        identity_overrides=conform(overrides, IDENTITY_OVERRIDES),
        sale_rows=extract_sale_pages(pages),
    )


def load_from_urls(spark: SparkSession, urls: DataFrame, menu_csv: str, overrides: DataFrame, target: str) -> DataFrame:
    """Fetch every document of ``urls``, curate all tables, publish them with the quarantine, and return the published sales.

    A fetch that fails or a malformed document ends the load before anything
    is published, so the tables published earlier stay current.
    """
    loading.load_with_quarantine(spark, curate(raw_from_urls(spark, urls, menu_csv, overrides)), target)
    return loading.read_published(spark, target, "sales")
