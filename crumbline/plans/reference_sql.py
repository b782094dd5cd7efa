"""Reference SQL (DuckDB dialect) stating what each job returns.

Each statement runs over the raw tables registered as views under their
own names (``menu_rows``, ``customer_records``, ``membership_records``,
``identity_overrides``, ``sale_rows``, ``sale_pages``).  The SQL is written
for clarity, not speed: it re-derives the curated tables with plain
window functions and materialises sale x membership pairs directly, so it
is an independent, brute-force statement of the Spark jobs' results.
Tests run both on small tables and compare.
"""

from __future__ import annotations

# Unicode White_Space characters, as an RE2 character class.
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _fold(expr: str) -> str:
    """Name under the report comparison: case, accents and trailing spaces ignored."""
    return f"strip_accents(lower(rtrim({expr}, ' ')))"


def _wallclock(expr: str) -> str:
    return f"TRY_CAST(regexp_replace({expr}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP)"


CURATED_CTES = f"""
products_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY src_pos) AS rn FROM menu_rows) WHERE rn = 1
),
products_x AS (
  SELECT src_pos, item_id,
         CASE WHEN regexp_full_match(item_id, '[+-]?[0-9]+') THEN TRY_CAST(item_id AS BIGINT) END AS product_id,
         {_strip('item_nome')} AS product_name,
         TRY_CAST(TRY_CAST(item_preco_cents AS HUGEINT) AS DECIMAL(38,2)) * CAST(0.01 AS DECIMAL(3,2)) AS price_exact
  FROM products_kept
),
products_r AS (
  SELECT *, item_id IS NULL AS r_not_null_id,
         item_id IS NOT NULL AND product_id IS NULL AS r_cast,
         product_name IS NULL OR length(product_name) > 100 OR coalesce(price_exact > 99999999.99, false) AS r_column_contract
  FROM products_x
),
products AS (
  SELECT product_id, product_name, CAST(price_exact AS DECIMAL(10,2)) AS price
  FROM products_r WHERE NOT (r_not_null_id OR r_cast OR r_column_contract)
),
customers_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos) AS rn FROM customer_records) WHERE rn = 1
),
customers_x AS (
  SELECT src_pos, id AS customer_id,
         CASE WHEN {_strip('nome')} IN ('', 'None') THEN NULL ELSE {_strip('nome')} END AS customer_name,
         CASE WHEN deletado IN ('true', '1') THEN true WHEN deletado IN ('false', '0') THEN false END AS is_deleted,
         {_wallclock('dt_delete')} AS deleted_at,
         deletado
  FROM customers_kept
),
customers_r AS (
  SELECT *, customer_id IS NULL AS r_not_null_id,
         NOT coalesce(deletado IN ('true', '1', 'false', '0'), false) AS r_flag_domain,
         coalesce(is_deleted = false AND deleted_at IS NOT NULL, false) AS r_soft_delete,
         customer_name IS NULL OR length(customer_name) > 100 AS r_column_contract
  FROM customers_x
),
customers AS (
  SELECT customer_id, customer_name, is_deleted, deleted_at FROM customers_r
  WHERE NOT (r_not_null_id OR r_flag_domain OR r_soft_delete OR r_column_contract)
),
memberships_kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos) AS rn FROM membership_records) WHERE rn = 1
),
memberships_r AS (
  SELECT src_pos, id AS membership_id, cliente_id AS customer_id,
         {_wallclock('dt_inicio_assinatura')} AS started_at, {_wallclock('dt_fim_assinatura')} AS ended_at,
         id IS NULL AS r_not_null_id, cliente_id IS NULL AS r_not_null_customer,
         {_wallclock('dt_inicio_assinatura')} IS NULL AS r_column_contract,
         cliente_id IS NOT NULL AND cliente_id NOT IN (SELECT customer_id FROM customers) AS r_foreign_key
  FROM memberships_kept
),
memberships AS (
  SELECT membership_id, customer_id, started_at, ended_at FROM memberships_r
  WHERE NOT (r_not_null_id OR r_not_null_customer OR r_column_contract OR r_foreign_key)
),
sale_once AS (SELECT DISTINCT page_id, row_pos, cliente, produto, data_da_venda FROM sale_rows),
sale_t AS (
  SELECT *, CASE WHEN regexp_full_match(replace(replace(data_da_venda, ' as ', ' '), 'h', ':'),
                                        '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}')
            THEN try_strptime(replace(replace(data_da_venda, ' as ', ' '), 'h', ':'), '%d/%m/%Y %H:%M') END AS sold_at
  FROM sale_once
),
sale_bad_time AS (SELECT page_id, row_pos FROM sale_t WHERE data_da_venda IS NOT NULL AND sold_at IS NULL),
sale_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cliente, produto, sold_at ORDER BY page_id, row_pos) AS rn
    FROM sale_t WHERE NOT (data_da_venda IS NOT NULL AND sold_at IS NULL)
  ) WHERE rn = 1
),
name_candidates AS (
  SELECT c.customer_name, count(*) AS n, min(c.customer_id) AS cid
  FROM customers c LEFT JOIN identity_overrides o ON o.cliente_nome = c.customer_name
  WHERE o.cliente_id IS NULL OR o.cliente_id = c.customer_id
  GROUP BY c.customer_name
),
sale_res AS (
  SELECT k.page_id, k.row_pos, {_strip('k.cliente')} AS customer_name,
         CASE WHEN regexp_full_match(k.produto, '[+-]?[0-9]+') THEN TRY_CAST(k.produto AS BIGINT) END AS product_id,
         k.sold_at, CASE WHEN nc.n = 1 THEN nc.cid END AS customer_id
  FROM sale_kept k LEFT JOIN name_candidates nc ON nc.customer_name = {_strip('k.cliente')}
),
sale_r AS (
  SELECT *, product_id IS NULL AS r_cast, customer_id IS NULL AS r_unresolved,
         product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) AS r_foreign_key
  FROM sale_res
),
sales AS (
  SELECT row_number() OVER (ORDER BY page_id, row_pos) AS sale_id, customer_id, customer_name, product_id, sold_at
  FROM sale_r WHERE NOT (r_cast OR r_unresolved OR r_foreign_key)
),
ps AS (
  SELECT s.*, p.product_name, p.price,
         coalesce({_fold('p.product_name')} = {_fold("'Pão de Queijo un.'")}, false) AS is_bonus
  FROM sales s LEFT JOIN products p USING (product_id)
),
sale_groups AS (
  SELECT customer_name, {_fold('customer_name')} AS g,
         min(customer_name) OVER (PARTITION BY {_fold('customer_name')}) AS shown
  FROM (SELECT DISTINCT customer_name FROM sales)
),
psg AS (SELECT ps.*, sg.g, sg.shown FROM ps JOIN sale_groups sg USING (customer_name)),
member_groups AS (
  SELECT {_fold('c.customer_name')} AS g, m.started_at
  FROM memberships m JOIN customers c USING (customer_id)
),
first_start AS (SELECT customer_id, min(started_at) AS s FROM memberships GROUP BY customer_id)
"""


def _q(body: str) -> str:
    return f"WITH {CURATED_CTES}\n{body}"


CURATE_PRODUCTS_SQL = _q("SELECT * FROM products")
CURATE_CUSTOMERS_SQL = _q("SELECT * FROM customers")
CURATE_MEMBERSHIPS_SQL = _q("SELECT * FROM memberships")
CURATE_SALES_SQL = _q("SELECT * FROM sales")

LOAD_CHECK_COUNTS_SQL = _q("""
SELECT table_name, rule, violations, violations = 0 AS passed FROM (
  SELECT 'products' AS table_name, 'not_null_id' AS rule, count_if(r_not_null_id) AS violations FROM products_r
  UNION ALL SELECT 'products', 'cast', count_if(r_cast) FROM products_r
  UNION ALL SELECT 'products', 'column_contract', count_if(r_column_contract) FROM products_r
  UNION ALL SELECT 'customers', 'not_null_id', count_if(r_not_null_id) FROM customers_r
  UNION ALL SELECT 'customers', 'flag_domain', count_if(r_flag_domain) FROM customers_r
  UNION ALL SELECT 'customers', 'soft_delete', count_if(r_soft_delete) FROM customers_r
  UNION ALL SELECT 'customers', 'column_contract', count_if(r_column_contract) FROM customers_r
  UNION ALL SELECT 'memberships', 'not_null_id', count_if(r_not_null_id) FROM memberships_r
  UNION ALL SELECT 'memberships', 'not_null_customer', count_if(r_not_null_customer) FROM memberships_r
  UNION ALL SELECT 'memberships', 'column_contract', count_if(r_column_contract) FROM memberships_r
  UNION ALL SELECT 'memberships', 'foreign_key', count_if(r_foreign_key) FROM memberships_r
  UNION ALL SELECT 'sales', 'time_parse', count(*) FROM sale_bad_time
  UNION ALL SELECT 'sales', 'cast', count_if(r_cast) FROM sale_r
  UNION ALL SELECT 'sales', 'unresolved', count_if(r_unresolved) FROM sale_r
  UNION ALL SELECT 'sales', 'foreign_key', count_if(r_foreign_key) FROM sale_r
)
""")

QUARANTINE_ROWS_SQL = _q("""
SELECT 'products' AS table_name, src_pos, NULL::BIGINT AS page_id, NULL::INTEGER AS row_pos, 'not_null_id' AS rule FROM products_r WHERE r_not_null_id
UNION ALL SELECT 'products', src_pos, NULL, NULL, 'cast' FROM products_r WHERE r_cast
UNION ALL SELECT 'products', src_pos, NULL, NULL, 'column_contract' FROM products_r WHERE r_column_contract
UNION ALL SELECT 'customers', src_pos, NULL, NULL, 'not_null_id' FROM customers_r WHERE r_not_null_id
UNION ALL SELECT 'customers', src_pos, NULL, NULL, 'flag_domain' FROM customers_r WHERE r_flag_domain
UNION ALL SELECT 'customers', src_pos, NULL, NULL, 'soft_delete' FROM customers_r WHERE r_soft_delete
UNION ALL SELECT 'customers', src_pos, NULL, NULL, 'column_contract' FROM customers_r WHERE r_column_contract
UNION ALL SELECT 'memberships', src_pos, NULL, NULL, 'not_null_id' FROM memberships_r WHERE r_not_null_id
UNION ALL SELECT 'memberships', src_pos, NULL, NULL, 'not_null_customer' FROM memberships_r WHERE r_not_null_customer
UNION ALL SELECT 'memberships', src_pos, NULL, NULL, 'column_contract' FROM memberships_r WHERE r_column_contract
UNION ALL SELECT 'memberships', src_pos, NULL, NULL, 'foreign_key' FROM memberships_r WHERE r_foreign_key
UNION ALL SELECT 'sales', NULL, page_id, row_pos, 'time_parse' FROM sale_bad_time
UNION ALL SELECT 'sales', NULL, page_id, row_pos, 'cast' FROM sale_r WHERE r_cast
UNION ALL SELECT 'sales', NULL, page_id, row_pos, 'unresolved' FROM sale_r WHERE r_unresolved
UNION ALL SELECT 'sales', NULL, page_id, row_pos, 'foreign_key' FROM sale_r WHERE r_foreign_key
""")

CUSTOMER_SPEND_SQL = _q("""
SELECT shown AS customer_name, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent
FROM psg GROUP BY shown ORDER BY customer_name
""")

VISIT_DAYS_SQL = _q("""
SELECT shown AS customer_name, count(DISTINCT CAST(sold_at AS DATE)) AS visit_days FROM psg GROUP BY shown
""")

FIRST_PURCHASE_SQL = _q("""
SELECT shown AS customer_name, sold_at, product_name FROM psg
WHERE sold_at IN (SELECT min(sold_at) FROM psg GROUP BY shown)
ORDER BY customer_name
""")

FIRST_PURCHASE_PER_CUSTOMER_SQL = _q("""
SELECT shown AS customer_name, sold_at, product_name FROM psg
WHERE sold_at = (SELECT min(sold_at) FROM psg p2 WHERE p2.shown = psg.shown)
""")

BEST_SELLER_SQL = _q("""
SELECT min(product_shown) AS product_name, count(*) AS order_count FROM (
  SELECT ps.*, {f} AS pg,
         coalesce(min(CASE WHEN sold THEN product_name END) OVER (PARTITION BY {f}), min(product_name) OVER (PARTITION BY {f})) AS product_shown
  FROM ps JOIN (SELECT p.product_id, p.product_id IN (SELECT product_id FROM sales) AS sold FROM products p) pp USING (product_id)
) GROUP BY pg ORDER BY order_count DESC, product_name LIMIT 1
""".format(f=_fold("product_name")))

FAVORITE_PRODUCTS_SQL = _q("""
SELECT customer_name, product_name, order_count FROM (
  SELECT shown AS customer_name, min(product_name) AS product_name, count(*) AS order_count,
         max(count(*)) OVER (PARTITION BY shown) AS top
  FROM psg GROUP BY shown, {f}
) WHERE order_count = top
""".format(f=_fold("product_name")))

LOYALTY_POINTS_SQL = _q("""
SELECT shown AS customer_name,
       CAST(sum(CASE WHEN is_bonus THEN price * 20 ELSE price * 10 END) AS DECIMAL(38,2)) AS points
FROM psg GROUP BY shown ORDER BY points DESC
""")

TOP_CUSTOMERS_BY_SPEND_SQL = _q("""
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY total_spent DESC) AS INTEGER) AS rank, customer_name, total_spent FROM (
    SELECT shown AS customer_name, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent FROM psg GROUP BY shown
  ) WHERE total_spent IS NOT NULL
) WHERE rank <= 10
""")

TOP_PRODUCTS_SQL = _q("""
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY sales_count DESC) AS INTEGER) AS rank, product_id, product_name, sales_count FROM (
    SELECT product_id, min(product_name) AS product_name, count(*) AS sales_count FROM ps GROUP BY product_id
  )
) WHERE rank <= 10
""")

KPI_TOTALS_SQL = _q("""
SELECT (SELECT CAST(sum(price) AS DECIMAL(20,2)) FROM ps) AS revenue,
       (SELECT count(*) FROM sales) AS sales_volume,
       (SELECT CASE WHEN count(*) > 0 THEN count_if(customer_id IN (SELECT customer_id FROM memberships)) / count(*) END
        FROM customers WHERE is_deleted = false) AS member_conversion
""")

ORDER_DETAIL_SQL = _q("""
SELECT sale_id, sold_at, customer_id, customer_name, product_id, product_name, price FROM ps
""")

MEMBER_PAIRS = """
pairs AS (SELECT psg.*, mg.started_at FROM psg JOIN member_groups mg USING (g))
"""

FIRST_PURCHASE_AS_MEMBER_SQL = _q(f""", {MEMBER_PAIRS}
SELECT customer_name, sold_at, product_name FROM (
  SELECT shown AS customer_name, sold_at, product_name,
         row_number() OVER (PARTITION BY shown ORDER BY sold_at, product_name) AS rn
  FROM pairs WHERE sold_at >= started_at
) WHERE rn = 1
""")

LAST_PURCHASE_BEFORE_MEMBERSHIP_SQL = _q(f""", {MEMBER_PAIRS}
SELECT customer_name, sold_at, product_name FROM (
  SELECT shown AS customer_name, sold_at, product_name,
         row_number() OVER (PARTITION BY shown ORDER BY sold_at DESC, product_name) AS rn
  FROM pairs WHERE sold_at < started_at
) WHERE rn = 1
""")

ITEMS_BEFORE_MEMBERSHIP_SQL = _q(f""", {MEMBER_PAIRS}
SELECT shown AS customer_name, count(*) AS item_count FROM pairs WHERE sold_at < started_at GROUP BY shown
""")

SPEND_BEFORE_MEMBERSHIP_SQL = _q(f""", {MEMBER_PAIRS}
SELECT shown AS customer_name, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent
FROM pairs WHERE sold_at < started_at GROUP BY shown
""")

WELCOME_WEEK_POINTS_SQL = _q(f""", {MEMBER_PAIRS}
SELECT shown AS customer_name, CAST(sum(
  CASE WHEN sold_at BETWEEN started_at AND started_at + INTERVAL 144 HOUR THEN price * 20
       WHEN is_bonus THEN price * 20 ELSE price * 10 END) AS DECIMAL(38,2)) AS points
FROM pairs WHERE sold_at <= TIMESTAMP '2025-02-28 00:00:00' GROUP BY shown
""")

FIRST_PURCHASE_AS_MEMBER_BY_ID_SQL = _q("""
SELECT customer_id, customer_name, sold_at, product_name FROM (
  SELECT ps.customer_id, ps.customer_name, ps.sold_at, ps.product_name,
         row_number() OVER (PARTITION BY ps.customer_id ORDER BY ps.sold_at, ps.product_name) AS rn
  FROM ps JOIN first_start f USING (customer_id) WHERE ps.sold_at >= f.s
) WHERE rn = 1
""")

ITEMS_BEFORE_MEMBERSHIP_BY_ID_SQL = _q("""
SELECT customer_id, min(customer_name) AS customer_name, count(*) AS item_count
FROM ps JOIN first_start f USING (customer_id) WHERE sold_at < f.s GROUP BY customer_id
""")

SPEND_BEFORE_MEMBERSHIP_BY_ID_SQL = _q("""
SELECT customer_id, min(customer_name) AS customer_name, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent
FROM ps JOIN first_start f USING (customer_id) WHERE sold_at < f.s GROUP BY customer_id
""")

WELCOME_WEEK_POINTS_CALENDAR_SQL = _q("""
SELECT customer_id, min(customer_name) AS customer_name, CAST(sum(
  CASE WHEN date_diff('day', CAST(f.s AS DATE), CAST(sold_at AS DATE)) BETWEEN 0 AND 6 THEN price * 20
       WHEN is_bonus THEN price * 20 ELSE price * 10 END) AS DECIMAL(38,2)) AS points
FROM ps JOIN first_start f USING (customer_id)
WHERE sold_at < TIMESTAMP '2025-03-01 00:00:00' GROUP BY customer_id
""")

SPEND_AROUND_MEMBERSHIP_START_SQL = _q("""
SELECT f.customer_id, f.s AS started_at,
       count(*) FILTER (WHERE ps.sold_at >= f.s - INTERVAL 30 DAY AND ps.sold_at < f.s) AS sales_before,
       CAST(coalesce(sum(ps.price) FILTER (WHERE ps.sold_at >= f.s - INTERVAL 30 DAY AND ps.sold_at < f.s), 0) AS DECIMAL(20,2)) AS spend_before,
       count(*) FILTER (WHERE ps.sold_at >= f.s AND ps.sold_at < f.s + INTERVAL 30 DAY) AS sales_after,
       CAST(coalesce(sum(ps.price) FILTER (WHERE ps.sold_at >= f.s AND ps.sold_at < f.s + INTERVAL 30 DAY), 0) AS DECIMAL(20,2)) AS spend_after
FROM first_start f LEFT JOIN ps ON ps.customer_id = f.customer_id
GROUP BY f.customer_id, f.s
""")

KPI_DAILY_SQL = _q("""
SELECT CAST(sold_at AS DATE) AS sale_date, CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(*) AS sales_volume,
       count(DISTINCT customer_id) AS distinct_customers
FROM ps WHERE sold_at IS NOT NULL GROUP BY 1
""")

MONTHLY_PRODUCT_REVENUE_SQL = _q("""
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month, product_id, min(product_name) AS product_name,
       count(*) AS sales_count, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM ps WHERE sold_at IS NOT NULL GROUP BY 1, 2
""")

HOURLY_SALES_PROFILE_SQL = _q("""
SELECT CAST(isodow(sold_at) AS INTEGER) AS weekday, CAST(hour(sold_at) AS INTEGER) AS hour, count(*) AS sales_count,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM ps WHERE sold_at IS NOT NULL GROUP BY 1, 2
""")

NEW_CUSTOMERS_BY_MONTH_SQL = _q("""
SELECT CAST(date_trunc('month', f) AS DATE) AS month, count(*) AS new_customers
FROM (SELECT customer_id, min(sold_at) AS f FROM sales GROUP BY customer_id) WHERE f IS NOT NULL GROUP BY 1
""")

COHORT_RETENTION_SQL = _q("""
, cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', min(sold_at)) AS DATE) AS cohort_month FROM sales
  WHERE sold_at IS NOT NULL GROUP BY customer_id
), active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS m FROM sales WHERE sold_at IS NOT NULL
)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       count(*) AS active_customers,
       (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size
FROM active a JOIN cohorts c USING (customer_id) GROUP BY 1, 2
""")

INACTIVE_CUSTOMERS_SQL = _q("""
SELECT customer_id, customer_name, customer_id IN (SELECT customer_id FROM memberships) AS is_member
FROM customers WHERE is_deleted = false AND customer_id NOT IN (SELECT customer_id FROM sales)
""")

MEMBERSHIP_STATUS_SNAPSHOT_SQL = _q("""
SELECT c.customer_id, c.is_deleted,
  CASE WHEN EXISTS (SELECT 1 FROM memberships m WHERE m.customer_id = c.customer_id AND m.started_at <= TIMESTAMP '2026-01-01'
                    AND (m.ended_at IS NULL OR TIMESTAMP '2026-01-01' < m.ended_at)) THEN 'active'
       WHEN EXISTS (SELECT 1 FROM memberships m WHERE m.customer_id = c.customer_id AND m.started_at <= TIMESTAMP '2026-01-01') THEN 'former'
       ELSE 'never' END AS status
FROM customers c
""")

MEMBERSHIP_REPORT_SQL = _q("""
SELECT m.membership_id, m.customer_id, m.started_at, m.ended_at,
       CAST(trunc(epoch_us(m.ended_at - m.started_at) / 86400000000.0) AS INTEGER) AS duration_days,
       count(s.sale_id) AS sales_count, CAST(coalesce(sum(s.price), 0) AS DECIMAL(20,2)) AS spend
FROM memberships m LEFT JOIN ps s ON s.customer_id = m.customer_id AND s.sold_at >= m.started_at
     AND (m.ended_at IS NULL OR s.sold_at < m.ended_at)
GROUP BY ALL
""")

VISIT_GAP_STATS_SQL = _q("""
, d AS (SELECT DISTINCT customer_id, CAST(sold_at AS DATE) AS d FROM sales WHERE sold_at IS NOT NULL)
SELECT customer_id, count(*) AS visit_days,
       date_diff('day', min(d), max(d)) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT *, date_diff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d), d) AS gap FROM d)
GROUP BY customer_id HAVING count(*) >= 2
""")

VISIT_STREAKS_SQL = _q("""
, d AS (SELECT DISTINCT customer_id, CAST(sold_at AS DATE) AS d FROM sales WHERE sold_at IS NOT NULL),
runs AS (
  SELECT customer_id, min(d) AS s, count(*) AS len FROM (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY d) AS INTEGER) AS island FROM d
  ) GROUP BY customer_id, island
)
SELECT customer_id, CAST(len AS INTEGER) AS longest_streak, s AS streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY len DESC, s) AS rn FROM runs
) WHERE rn = 1
""")

PRODUCT_PAIRS_SAME_VISIT_SQL = _q("""
, b AS (SELECT DISTINCT customer_id, sold_at, product_id FROM sales WHERE sold_at IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.sold_at = y.sold_at AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
""")

RUNNING_POINTS_BALANCE_SQL = _q("""
SELECT customer_id, sale_date, day_points,
       CAST(sum(day_points) OVER (PARTITION BY customer_id ORDER BY sale_date) AS DECIMAL(38,2)) AS balance
FROM (
  SELECT customer_id, CAST(sold_at AS DATE) AS sale_date,
         CAST(sum(coalesce(CASE WHEN is_bonus THEN price * 20 ELSE price * 10 END, 0)) AS DECIMAL(38,2)) AS day_points
  FROM ps WHERE sold_at IS NOT NULL GROUP BY 1, 2
)
""")

MEMBERSHIP_AFTER_DELETION_SQL = _q("""
SELECT m.membership_id, m.customer_id, m.started_at, c.deleted_at
FROM memberships m JOIN customers c USING (customer_id)
WHERE c.is_deleted AND c.deleted_at IS NOT NULL AND m.started_at > c.deleted_at
""")

MEMBERSHIP_OVERLAPS_SQL = _q("""
SELECT a.customer_id, a.membership_id AS membership_id_a, b.membership_id AS membership_id_b
FROM memberships a JOIN memberships b ON a.customer_id = b.customer_id AND a.membership_id < b.membership_id
WHERE (a.ended_at IS NULL OR a.ended_at > a.started_at) AND (b.ended_at IS NULL OR b.ended_at > b.started_at)
  AND a.started_at < coalesce(b.ended_at, TIMESTAMP '9999-12-31') AND b.started_at < coalesce(a.ended_at, TIMESTAMP '9999-12-31')
""")

SALES_TO_DELETED_CUSTOMERS_SQL = _q("""
SELECT c.customer_id, c.customer_name, c.deleted_at, count(*) AS sales_count,
       count(*) FILTER (WHERE s.sold_at > c.deleted_at) AS sales_after_deletion, max(s.sold_at) AS last_sale
FROM customers c JOIN sales s USING (customer_id) WHERE c.is_deleted GROUP BY ALL
""")

MEMBERS_BY_MONTH_SQL = _q("""
, firsts AS (SELECT CAST(date_trunc('month', s) AS DATE) AS month FROM first_start),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM firsts), (SELECT max(month) FROM firsts), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT cal.month, count(f.month) AS new_members,
       sum(count(f.month)) OVER (ORDER BY cal.month) AS cumulative_members
FROM cal LEFT JOIN firsts f USING (month) GROUP BY cal.month
""")

CUSTOMER_PROFILE_SQL = _q("""
, fav AS (
  SELECT customer_id, product_id AS favorite_product_id FROM (
    SELECT customer_id, product_id, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_id) AS rn
    FROM ps GROUP BY customer_id, product_id
  ) WHERE rn = 1
)
SELECT ps.customer_id, min(ps.customer_name) AS customer_name, min(sold_at) AS first_sale, max(sold_at) AS last_sale,
       count(*) AS sales_count, count(DISTINCT CAST(sold_at AS DATE)) AS visit_days,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_spent,
       CAST(sum(CASE WHEN is_bonus THEN price * 20 ELSE price * 10 END) AS DECIMAL(38,2)) AS points,
       min(fav.favorite_product_id) AS favorite_product_id,
       CAST(date_diff('day', CAST(max(sold_at) AS DATE), (SELECT CAST(max(sold_at) AS DATE) FROM sales)) AS INTEGER) AS days_since_last,
       ps.customer_id IN (SELECT customer_id FROM memberships) AS is_member
FROM ps JOIN fav USING (customer_id) GROUP BY ps.customer_id
""")

LAPSED_MEMBERS_SQL = _q("""
, as_of AS (SELECT max(sold_at) AS t FROM sales),
members AS (SELECT DISTINCT customer_id FROM memberships, as_of WHERE started_at <= t AND (ended_at IS NULL OR t < ended_at)),
last AS (SELECT customer_id, max(sold_at) AS last_sale FROM sales GROUP BY customer_id)
SELECT m.customer_id, l.last_sale, CAST(date_diff('day', CAST(l.last_sale AS DATE), CAST(as_of.t AS DATE)) AS INTEGER) AS days_since
FROM members m LEFT JOIN last l USING (customer_id), as_of
WHERE l.last_sale IS NULL OR l.last_sale < as_of.t - INTERVAL 30 DAY
""")

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'menu_rows' AS table_name, item_id AS id, count(*) AS copies,
       count(DISTINCT (item_id, item_nome, item_preco_cents)) AS versions, min(src_pos) AS kept_src_pos
FROM menu_rows GROUP BY item_id HAVING count(*) >= 2
UNION ALL
SELECT 'customer_records', CAST(id AS VARCHAR), count(*), count(DISTINCT (id, nome, deletado, dt_delete)), min(src_pos)
FROM customer_records GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'membership_records', CAST(id AS VARCHAR), count(*),
       count(DISTINCT (id, cliente_id, dt_inicio_assinatura, dt_fim_assinatura)), min(src_pos)
FROM membership_records GROUP BY id HAVING count(*) >= 2
"""

AMBIGUOUS_CUSTOMER_NAMES_SQL = _q("""
SELECT c.customer_name, count(DISTINCT c.customer_id) AS id_count,
       count(DISTINCT c.customer_id) FILTER (WHERE c.is_deleted = false) AS active_ids,
       min(o.cliente_id) AS pinned_id,
       coalesce(bool_or(c.customer_id = o.cliente_id), false) AS resolvable
FROM customers c LEFT JOIN identity_overrides o ON o.cliente_nome = c.customer_name
GROUP BY c.customer_name HAVING count(DISTINCT c.customer_id) >= 2
""")

FOLDED_NAME_COLLISIONS_SQL = _q(f"""
SELECT min(customer_name) AS shown_name, count(DISTINCT customer_name) AS spellings, count(DISTINCT customer_id) AS customer_ids
FROM customers GROUP BY {_fold('customer_name')} HAVING count(DISTINCT customer_name) >= 2
""")

SHARED_PRODUCT_NAMES_SQL = _q(f"""
SELECT min(product_name) AS product_name, count(DISTINCT product_id) AS product_ids, min(price) AS min_price, max(price) AS max_price
FROM products GROUP BY {_fold('product_name')} HAVING count(DISTINCT product_id) >= 2
""")

RELANDED_PAGES_SQL = """
SELECT 'sale_rows' AS table_name, page_id, max(n) AS copies
FROM (SELECT page_id, row_pos, count(*) AS n FROM sale_rows GROUP BY ALL) GROUP BY page_id HAVING max(n) > 1
UNION ALL
SELECT 'sale_pages', page_id, count(*) FROM sale_pages GROUP BY page_id HAVING count(*) > 1
"""

SALE_NAME_VARIANTS_SQL = _q(f"""
, names AS (
  SELECT {_strip('cliente')} AS sale_name, count(*) AS row_count
  FROM (SELECT DISTINCT page_id, row_pos, cliente FROM sale_rows)
  WHERE {_strip('cliente')} IS NOT NULL AND {_strip('cliente')} <> '' GROUP BY 1
)
SELECT n.sale_name, min(n.row_count) AS row_count, count(DISTINCT c.customer_name) AS candidate_names
FROM names n JOIN customers c ON {_fold('c.customer_name')} = {_fold('n.sale_name')}
WHERE n.sale_name NOT IN (SELECT customer_name FROM customers)
GROUP BY n.sale_name
""")

# Job name -> statement.
BY_JOB = {
    "curate_products": CURATE_PRODUCTS_SQL,
    "curate_customers": CURATE_CUSTOMERS_SQL,
    "curate_memberships": CURATE_MEMBERSHIPS_SQL,
    "curate_sales": CURATE_SALES_SQL,
    "enforce_load_checks": LOAD_CHECK_COUNTS_SQL,
    "quarantined_rows": QUARANTINE_ROWS_SQL,
    "customer_spend": CUSTOMER_SPEND_SQL,
    "visit_days": VISIT_DAYS_SQL,
    "first_purchase": FIRST_PURCHASE_SQL,
    "first_purchase_per_customer": FIRST_PURCHASE_PER_CUSTOMER_SQL,
    "best_seller": BEST_SELLER_SQL,
    "favorite_products": FAVORITE_PRODUCTS_SQL,
    "loyalty_points": LOYALTY_POINTS_SQL,
    "top_customers_by_spend": TOP_CUSTOMERS_BY_SPEND_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "kpi_totals": KPI_TOTALS_SQL,
    "order_detail": ORDER_DETAIL_SQL,
    "first_purchase_as_member": FIRST_PURCHASE_AS_MEMBER_SQL,
    "last_purchase_before_membership": LAST_PURCHASE_BEFORE_MEMBERSHIP_SQL,
    "items_before_membership": ITEMS_BEFORE_MEMBERSHIP_SQL,
    "spend_before_membership": SPEND_BEFORE_MEMBERSHIP_SQL,
    "welcome_week_points": WELCOME_WEEK_POINTS_SQL,
    "first_purchase_as_member_by_id": FIRST_PURCHASE_AS_MEMBER_BY_ID_SQL,
    "items_before_membership_by_id": ITEMS_BEFORE_MEMBERSHIP_BY_ID_SQL,
    "spend_before_membership_by_id": SPEND_BEFORE_MEMBERSHIP_BY_ID_SQL,
    "welcome_week_points_calendar": WELCOME_WEEK_POINTS_CALENDAR_SQL,
    "spend_around_membership_start": SPEND_AROUND_MEMBERSHIP_START_SQL,
    "kpi_daily": KPI_DAILY_SQL,
    "monthly_product_revenue": MONTHLY_PRODUCT_REVENUE_SQL,
    "hourly_sales_profile": HOURLY_SALES_PROFILE_SQL,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "membership_status_snapshot": MEMBERSHIP_STATUS_SNAPSHOT_SQL,
    "membership_report": MEMBERSHIP_REPORT_SQL,
    "visit_gap_stats": VISIT_GAP_STATS_SQL,
    "visit_streaks": VISIT_STREAKS_SQL,
    "product_pairs_same_visit": PRODUCT_PAIRS_SAME_VISIT_SQL,
    "running_points_balance": RUNNING_POINTS_BALANCE_SQL,
    "membership_after_deletion": MEMBERSHIP_AFTER_DELETION_SQL,
    "membership_overlaps": MEMBERSHIP_OVERLAPS_SQL,
    "sales_to_deleted_customers": SALES_TO_DELETED_CUSTOMERS_SQL,
    "members_by_month": MEMBERS_BY_MONTH_SQL,
    "customer_profile": CUSTOMER_PROFILE_SQL,
    "lapsed_members": LAPSED_MEMBERS_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "ambiguous_customer_names": AMBIGUOUS_CUSTOMER_NAMES_SQL,
    "folded_name_collisions": FOLDED_NAME_COLLISIONS_SQL,
    "shared_product_names": SHARED_PRODUCT_NAMES_SQL,
    "relanded_pages": RELANDED_PAGES_SQL,
    "sale_name_variants": SALE_NAME_VARIANTS_SQL,
}
