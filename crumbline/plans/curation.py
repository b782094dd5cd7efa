"""Curation: raw exports to the four curated tables, with rule flags.

Each ``check_*`` function returns a :class:`~crumbline.operators.rules.Checked`
holding the rows its rules examine; valid rows, quarantine rows and
violation counts all derive from it.

Shared conventions:

* De-duplication keeps the first source row per id (smallest ``src_pos``;
  NULL ids form one group) and runs *before* the rules, so a later copy is
  never examined.
* Names are stripped of leading and trailing Unicode white space and are
  compared exactly (binary) while loading; reports compare them ignoring
  case and accents.
* Times are zone-less wall-clock values; an ISO offset is dropped without
  conversion.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.functions.money import cents_to_price, price_too_large
from crumbline.functions.text import null_sentinels, strip_space
from crumbline.functions.timeparse import day_first_sale_time, wallclock_timestamp
from crumbline.llm.scratch import written
from crumbline.operators.dedup import keep_first, keep_first_place
from crumbline.operators.ids import assign_dense_ids
from crumbline.operators.rules import Checked, with_rules
from crumbline.session import partitions_for
from crumbline.tables import RawTables

MAX_NAME_CHARS = 100
_SLICES = 64  # tasks that may share the sales of one frequent name
_INTEGER_TEXT = r"^[+-]?[0-9]+$"

PRODUCT_RULES = ("not_null_id", "cast", "column_contract")
CUSTOMER_RULES = ("not_null_id", "flag_domain", "soft_delete", "column_contract")
MEMBERSHIP_RULES = ("not_null_id", "not_null_customer", "column_contract", "foreign_key")
SALE_RULES = ("time_parse", "cast", "unresolved", "foreign_key")

# Accepted spellings of the soft-delete flag, compared exactly.
FLAG_TRUE = ("true", "1")
FLAG_FALSE = ("false", "0")


def integer_text(col: Column) -> Column:
    """The text as a bigint when it is an integer literal, else NULL."""
    return F.when(col.rlike(_INTEGER_TEXT), col.try_cast("long"))


def _too_long(col: Column) -> Column:
    return F.char_length(col) > MAX_NAME_CHARS


def check_products(menu_rows: DataFrame) -> Checked:
    """Products: keep the first line per id text, cents to money, strip names."""
    kept = keep_first(menu_rows, ["item_id"], ["src_pos"])
    shaped = kept.select(
        "src_pos",
        "item_id",
        integer_text(F.col("item_id")).alias("product_id"),
        strip_space("item_nome").alias("product_name"),
        cents_to_price("item_preco_cents").alias("price"),
        price_too_large("item_preco_cents").alias("_price_overflow"),
    )
    examined = with_rules(shaped, {
        "not_null_id": F.col("item_id").isNull(),
        "cast": F.col("item_id").isNotNull() & F.col("product_id").isNull(),
        "column_contract": F.col("product_name").isNull()
        | _too_long(F.col("product_name"))
        | F.col("_price_overflow"),
    })
    return Checked("products", examined, PRODUCT_RULES, ("product_id", "product_name", "price"), ("src_pos",))


def check_customers(customer_records: DataFrame) -> Checked:
    """Customers: strip and null out sentinel names, keep first per id, map the flag."""
    kept = keep_first(customer_records, ["id"], ["src_pos"])
    flag = F.col("deletado")
    shaped = kept.select(
        "src_pos",
        F.col("id").alias("customer_id"),
        null_sentinels(strip_space("nome")).alias("customer_name"),
        F.when(flag.isin(*FLAG_TRUE), F.lit(True)).when(flag.isin(*FLAG_FALSE), F.lit(False)).alias("is_deleted"),
        wallclock_timestamp("dt_delete").alias("deleted_at"),
        flag.alias("_flag"),
    )
    examined = with_rules(shaped, {
        "not_null_id": F.col("customer_id").isNull(),
        "flag_domain": ~F.coalesce(F.col("_flag").isin(*FLAG_TRUE, *FLAG_FALSE), F.lit(False)),
        "soft_delete": (F.col("is_deleted") == F.lit(False)) & F.col("deleted_at").isNotNull(),
        "column_contract": F.col("customer_name").isNull() | _too_long(F.col("customer_name")),
    })
    return Checked(
        "customers", examined, CUSTOMER_RULES, ("customer_id", "customer_name", "is_deleted", "deleted_at"), ("src_pos",)
    )


def check_memberships(membership_records: DataFrame, customers: DataFrame) -> Checked:
    """Memberships: keep first per id, parse both times, check the customer exists."""
    kept = keep_first(membership_records, ["id"], ["src_pos"])
    known = customers.select(F.col("customer_id").alias("_known_id")).distinct()
    shaped = kept.select(
        "src_pos",
        F.col("id").alias("membership_id"),
        F.col("cliente_id").alias("customer_id"),
        wallclock_timestamp("dt_inicio_assinatura").alias("started_at"),
        wallclock_timestamp("dt_fim_assinatura").alias("ended_at"),
    ).join(known, F.col("customer_id") == F.col("_known_id"), "left")
    examined = with_rules(shaped, {
        "not_null_id": F.col("membership_id").isNull(),
        "not_null_customer": F.col("customer_id").isNull(),
        "column_contract": F.col("started_at").isNull(),
        "foreign_key": F.col("customer_id").isNotNull() & F.col("_known_id").isNull(),
    })
    return Checked(
        "memberships", examined, MEMBERSHIP_RULES, ("membership_id", "customer_id", "started_at", "ended_at"), ("src_pos",)
    )


def name_candidates(customers: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per exact customer name: how many ids a sale with that name could mean.

    Deleted customers count.  A name listed in the overrides may only
    resolve to its pinned id.  Returns ``(customer_name, _candidates,
    _candidate_id)``; a name resolves when ``_candidates == 1``.
    """
    pins = overrides.select(F.col("cliente_nome").alias("_pin_name"), F.col("cliente_id").alias("_pin_id"))
    joined = customers.select("customer_id", "customer_name").join(
        pins, F.col("customer_name") == F.col("_pin_name"), "left"
    )
    allowed = joined.where(F.col("_pin_id").isNull() | (F.col("customer_id") == F.col("_pin_id")))
    return allowed.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("_candidates"), F.min("customer_id").alias("_candidate_id")
    )


def parse_sale_cells(rows: DataFrame) -> DataFrame:
    """Add ``customer_name``, ``sold_at`` and ``_time_bad`` to rows holding the raw sale cells."""
    parsed = rows.withColumns({"customer_name": strip_space("cliente"), "sold_at": day_first_sale_time("data_da_venda")})
    return parsed.withColumn("_time_bad", F.col("data_da_venda").isNotNull() & F.col("sold_at").isNull())


def count_names(rows: DataFrame) -> tuple[int, list[str]]:
    """The number of ``rows``, and the names that may hold more than a thousandth of them, by an estimate."""
    top = rows.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(customer_name, {_SLICES}, 10000)").alias("top")).first()
    return top["n"], [name for name, count in top["top"] or [] if name is not None and count * 1000 > top["n"]]


def resolve_sale_rows(
    rows: DataFrame, customers: DataFrame, overrides: DataFrame, products: DataFrame, sliced: Sequence[str] | None = None
) -> DataFrame:
    """Resolve names to ids, cast products and flag the three lookup rules.

    ``rows`` has ``customer_name`` and ``produto``.  Adds ``customer_id``,
    ``product_id`` and the rule columns for ``cast``, ``unresolved`` and
    ``foreign_key``.  With ``sliced``, rows also have a ``_slice``: 0, or any
    below 64 for the names listed there.

    The lookup builds its hash tables from the names, in as many tasks as
    there are partitions, so the sales aren't sorted and no name is sent to
    the driver.
    """
    candidates, on = name_candidates(customers, overrides), ["customer_name"]
    if sliced is not None:
        every = F.sequence(F.lit(0), F.lit(_SLICES - 1))
        candidates = candidates.withColumn("_slice", F.explode(F.when(F.col("customer_name").isin(*sliced), every).otherwise(F.array(F.lit(0)))))
        on.append("_slice")
    product_ids = products.select(F.col("product_id").alias("_known_product")).distinct()
    shaped = rows.withColumn("product_id", integer_text(F.col("produto")))
    looked_up = shaped.join(candidates.hint("shuffle_hash"), on, "left").join(
        product_ids, F.col("product_id") == F.col("_known_product"), "left"
    )
    resolved = looked_up.withColumn(
        "customer_id", F.when(F.col("_candidates") == 1, F.col("_candidate_id"))
    )
    return with_rules(resolved, {
        "cast": F.col("product_id").isNull(),
        "unresolved": F.col("customer_id").isNull(),
        "foreign_key": F.col("product_id").isNotNull() & F.col("_known_product").isNull(),
    })


def _spread(rows: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """``rows`` dealt by ``keys``; as the session sets it, so that small inputs take few tasks, or over more tasks for many rows."""
    spark = rows.sparkSession
    n = partitions_for(spark, n_rows)
    return rows.repartition(n, *keys) if n > int(spark.conf.get("spark.sql.shuffle.partitions")) else rows.repartition(*keys)


@dataclass(frozen=True)
class CuratedSales:
    checked: Checked
    table: DataFrame  # numbered valid sales


def check_sales(sale_rows: DataFrame, customers: DataFrame, overrides: DataFrame, products: DataFrame) -> Checked:
    """Sales: parse times, de-duplicate, resolve names, flag rules (no ids yet).

    One aggregate keeps the first row, in page order, of every group:
    readable rows group by ``(cliente, produto, sold_at)``; a row whose
    time does not parse groups only with its own copies (same
    ``page_id, row_pos``) and is then judged by ``time_parse`` alone.
    Copies of one ``(page_id, row_pos)`` hold identical cells, so this also
    collapses re-landed pages, in a single pass over the sales rows.

    Sales are shuffled once, by name, for both the aggregate and the lookup of
    the name; those of a frequent name are sliced by product and time.  The
    number of tasks follows the number of sales, so that none has to spill.
    """
    parsed = parse_sale_cells(sale_rows.select("page_id", "row_pos", "cliente", "produto", "data_da_venda"))
    n_rows, frequent = count_names(parsed)
    name, slice_of = F.col("customer_name"), F.pmod(F.xxhash64("produto", "sold_at"), F.lit(_SLICES)).cast("int")
    keyed = parsed.select(
        "page_id", "row_pos", "customer_name", "produto", "sold_at",
        F.when(F.col("cliente") != name, F.col("cliente")).alias("_as_received"),  # with the name, as good a key as the text itself
        F.when(F.col("_time_bad"), F.struct("page_id", "row_pos")).alias("_bad_row"),
        F.when(name.isNull() | name.isin(*frequent), slice_of).otherwise(0).alias("_slice"),
    )
    by_name = ["customer_name", "_slice"]
    kept = keep_first_place(_spread(keyed, n_rows, by_name), [*by_name, "_as_received", "produto", "sold_at", "_bad_row"])
    kept = kept.withColumn("_time_bad", F.col("_bad_row").isNotNull())
    judged = resolve_sale_rows(kept, customers, overrides, products, frequent)
    readable = ~F.col("_time_bad")
    examined = judged.withColumns({
        "_rule_time_parse": F.col("_time_bad"),
        "_rule_cast": F.col("_rule_cast") & readable,
        "_rule_unresolved": F.col("_rule_unresolved") & readable,
        "_rule_foreign_key": F.col("_rule_foreign_key") & readable,
    })
    cols = ["page_id", "row_pos", "customer_id", "customer_name", "product_id", "sold_at"]
    rule_cols = [f"_rule_{r}" for r in SALE_RULES]
    return Checked("sales", examined.select(*cols, *rule_cols), SALE_RULES, tuple(cols), ("page_id", "row_pos"))


def number_sales(valid: DataFrame, start: Column | int = 1, cache_input: bool = True) -> DataFrame:
    """Give valid sales gap-free ids in ``(page_id, row_pos)`` order."""
    numbered = assign_dense_ids(valid, ["page_id", "row_pos"], "sale_id", start=start, cache_input=cache_input)
    return numbered.select(
        "sale_id", "customer_id", "customer_name", "product_id", "sold_at", "page_id", "row_pos"
    )


@dataclass(frozen=True)
class Curated:
    """The four curated tables of one load, with the checks behind them."""

    products_checked: Checked
    customers_checked: Checked
    memberships_checked: Checked
    products: DataFrame
    customers: DataFrame
    memberships: DataFrame
    overrides: DataFrame
    sale_rows: DataFrame

    @property
    def checks(self) -> tuple[Checked, ...]:
        return (self.products_checked, self.customers_checked, self.memberships_checked, self.sales_checked)

    @property
    def gate_checks(self) -> tuple[Checked, ...]:
        """The same checks for a load that may be refused: sales are examined without writing them, unless they already are."""
        sales = self.__dict__.get("sales_checked") or self._sales_examined
        return (self.products_checked, self.customers_checked, self.memberships_checked, sales)

    @cached_property
    def _sales_examined(self) -> Checked:
        return check_sales(self.sale_rows, self.customers, self.overrides, self.products)

    @cached_property
    def sales_checked(self) -> Checked:
        """The examined sales, written on first use.

        The numbered table, the rule counts and the quarantine all read them;
        as a table they leave the executors' memory to the reports.
        """
        return replace(self._sales_examined, examined=written(self._sales_examined.examined, "examined"))

    @cached_property
    def sales(self) -> DataFrame:
        """Valid sales with their ids, ``page_id`` and ``row_pos``; numbered and written on first use."""
        return number_sales(self.sales_checked.valid(), cache_input=False)

    @property
    def sales_table(self) -> DataFrame:
        return self.sales.select("sale_id", "customer_id", "customer_name", "product_id", "sold_at")


def curate(raw: RawTables) -> Curated:
    """Curate all four tables from the raw exports.

    Nothing is computed here: each table is read when it is used.  Sales get
    their ids when :attr:`Curated.sales` is first asked for, over a written
    copy of the valid sales, so every report reads materialised rows, and
    jobs that need no sales never write any.
    """
    products_c = check_products(raw.menu_rows)
    customers_c = check_customers(raw.customer_records)
    # Dimension-sized results reused by size checks, joins and reports.
    products = products_c.valid().persist()
    customers = customers_c.valid().persist()
    memberships_c = check_memberships(raw.membership_records, customers)
    return Curated(
        products_checked=products_c,
        customers_checked=customers_c,
        memberships_checked=memberships_c,
        products=products,
        customers=customers,
        memberships=memberships_c.valid(),
        overrides=raw.identity_overrides,
        sale_rows=raw.sale_rows,
    )
