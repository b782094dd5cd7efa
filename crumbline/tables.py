"""Raw input schemas, curated table contracts and raw-table loading.

Raw tables arrive as text exactly as exported; every curated table has a
declared contract (column names and types) that curation casts to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw exports, all values text as received unless noted.
MENU_ROWS = T.StructType([
    T.StructField("src_pos", T.LongType(), False),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_nome", T.StringType()),
    T.StructField("item_preco_cents", T.StringType()),
])

CUSTOMER_RECORDS = T.StructType([
    T.StructField("src_pos", T.LongType(), False),
    T.StructField("id", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("deletado", T.StringType()),
    T.StructField("dt_delete", T.StringType()),
])

MEMBERSHIP_RECORDS = T.StructType([
    T.StructField("src_pos", T.LongType(), False),
    T.StructField("id", T.LongType()),
    T.StructField("cliente_id", T.LongType()),
    T.StructField("dt_inicio_assinatura", T.StringType()),
    T.StructField("dt_fim_assinatura", T.StringType()),
])

IDENTITY_OVERRIDES = T.StructType([
    T.StructField("cliente_nome", T.StringType(), False),
    T.StructField("cliente_id", T.LongType(), False),
])

SALE_ROWS = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("row_pos", T.IntegerType(), False),
    T.StructField("cliente", T.StringType()),
    T.StructField("produto", T.StringType()),
    T.StructField("data_da_venda", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
])

SALE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("html", T.StringType(), False),
])

RAW_SCHEMAS = {
    "menu_rows": MENU_ROWS,
    "customer_records": CUSTOMER_RECORDS,
    "membership_records": MEMBERSHIP_RECORDS,
    "identity_overrides": IDENTITY_OVERRIDES,
    "sale_rows": SALE_ROWS,
    "sale_pages": SALE_PAGES,
}

# Curated table contracts.
PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("deleted_at", T.TimestampNTZType()),
])

MEMBERSHIPS = T.StructType([
    T.StructField("membership_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
])

SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("sold_at", T.TimestampNTZType()),
])

QUARANTINE = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("src_pos", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("rule", T.StringType()),
])

CURATED_SCHEMAS = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "memberships": MEMBERSHIPS,
    "sales": SALES,
}


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its explicit schema, columns by name."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one load."""

    menu_rows: DataFrame
    customer_records: DataFrame
    membership_records: DataFrame
    identity_overrides: DataFrame
    sale_rows: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "RawTables":
        return cls(
            menu_rows=read_raw(spark, base_dir, "menu_rows"),
            customer_records=read_raw(spark, base_dir, "customer_records"),
            membership_records=read_raw(spark, base_dir, "membership_records"),
            identity_overrides=read_raw(spark, base_dir, "identity_overrides"),
            sale_rows=read_raw(spark, base_dir, "sale_rows"),
        )
