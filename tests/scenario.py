"""A small bakery scenario with hand-worked answers (people, times and prices are made up for the tests).

Six customers: two are called Caio, of whom the older record is deleted and
the override pins the name to id 5; Inês never buys.  Beatriz has renewed her
membership.  Sale row 4 repeats row 3 and is dropped, so the eleven kept
sales get ids 1..11.
"""

from __future__ import annotations

import datetime as dt

from crumbline.tables import RawTables

MENU = [
    (1, "1", "Pão de Queijo un.", "450"),
    (2, "2", "Café coado 200 ml", "600"),
    (3, "3", "Bolo de fubá fatia", "850"),
    (4, "4", "Torta de limão fatia", "1400"),
]
CUSTOMERS = [
    (1, 1, "Beatriz", "false", None),
    (2, 2, "Otávio", "false", None),
    (3, 3, "Caio", "true", "2025-01-03T09:00:00.000Z"),
    (4, 4, "Lívia", "false", None),
    (5, 5, "Caio", "false", None),
    (6, 6, "Inês", "false", None),
]
MEMBERSHIPS = [
    (1, 1, 1, "2025-01-10T08:00:00.000Z", "2025-01-31T08:00:00.000Z"),
    (2, 2, 1, "2025-02-01T08:00:00.000Z", None),
    (3, 3, 3, "2025-01-05T12:00:00.000Z", "2025-01-20T12:00:00.000Z"),
    (4, 4, 4, "2025-02-10T09:30:00.000Z", None),
]
OVERRIDES = [("Caio", 5)]
SALES = [  # (customer name, product id, sale time) in page order
    ("Otávio", "3", "06/01/2025 as 10h15"),
    ("Beatriz", "2", "06/01/2025 as 10h15"),
    ("Beatriz", "1", "12/01/2025 as 07h40"),
    ("Caio", "1", "04/01/2025 as 16h05"),
    ("Caio", "1", "04/01/2025 as 16h05"),
    ("Caio", "4", "12/01/2025 as 07h40"),
    ("Beatriz", "4", "09/02/2025 as 09h00"),
    ("Lívia", "2", "09/02/2025 as 09h00"),
    ("Lívia", "3", "10/02/2025 as 09h30"),
    ("Lívia", "2", "27/02/2025 as 11h00"),
    ("Otávio", "3", "27/02/2025 as 11h00"),
    ("Otávio", "1", "27/02/2025 as 11h00"),
]
FETCHED = dt.datetime(2025, 3, 1, 6, 0)


def raw_tables(spark, sales=SALES, customers=CUSTOMERS, menu=MENU, memberships=MEMBERSHIPS, overrides=OVERRIDES) -> RawTables:
    return RawTables(
        menu_rows=spark.createDataFrame(menu, "src_pos long, item_id string, item_nome string, item_preco_cents string"),
        customer_records=spark.createDataFrame(customers, "src_pos long, id long, nome string, deletado string, dt_delete string"),
        membership_records=spark.createDataFrame(
            memberships, "src_pos long, id long, cliente_id long, dt_inicio_assinatura string, dt_fim_assinatura string"
        ),
        identity_overrides=spark.createDataFrame(overrides, "cliente_nome string, cliente_id long"),
        sale_rows=spark.createDataFrame(
            [(1, i, c, p, t, FETCHED) for i, (c, p, t) in enumerate(sales)],
            "page_id long, row_pos int, cliente string, produto string, data_da_venda string, fetched_at timestamp_ntz",
        ),
    )
