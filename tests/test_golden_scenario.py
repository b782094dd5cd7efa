"""Every report on the made-up scenario, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import scenario as sc
from crumbline.plans import analytics, membership
from crumbline.plans.curation import curate
from crumbline.plans.model import Model

PAO, CAFE, BOLO, TORTA = (name for _, _, name, _ in sc.MENU)
JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
at, day = dt.datetime, dt.date


@pytest.fixture(scope="module")
def model(spark):
    return Model(curate(sc.raw_tables(spark)))


def rows(df, *cols):
    """The rows in order of their text; amounts as floats, which are exact for the few cents here."""
    plain = lambda v: float(v) if isinstance(v, Decimal) else v
    return sorted((tuple(plain(r[c]) for c in cols or df.columns) for r in df.collect()), key=str)


def test_curated_sales_drop_the_repeat_and_pin_the_shared_name(model):
    sales = model.sales.orderBy("sale_id").collect()
    assert [s.sale_id for s in sales] == list(range(1, 12))
    assert {s.customer_id for s in sales if s.customer_name == "Caio"} == {5}


def test_purchases_next_to_membership_starts(model):
    columns = ("customer_name", "sold_at", "product_name")
    assert rows(membership.first_purchase_as_member(model), *columns) == [
        ("Beatriz", at(2025, 1, 12, 7, 40), PAO), ("Caio", at(2025, 1, 12, 7, 40), TORTA), ("Lívia", at(2025, 2, 10, 9, 30), BOLO)
    ]
    assert rows(membership.last_purchase_before_membership(model), *columns) == [
        ("Beatriz", at(2025, 1, 12, 7, 40), PAO), ("Caio", at(2025, 1, 4, 16, 5), PAO), ("Lívia", at(2025, 2, 9, 9), CAFE)
    ]


def test_membership_by_own_id(model):
    assert rows(membership.first_purchase_as_member_by_id(model), "customer_id", "sold_at") == [
        (1, at(2025, 1, 12, 7, 40)), (4, at(2025, 2, 10, 9, 30))
    ]
    assert rows(membership.items_before_membership_by_id(model), "customer_id", "item_count") == [(1, 1), (4, 1)]
    assert rows(membership.spend_before_membership_by_id(model), "customer_id", "total_spent") == [(1, 6.0), (4, 6.0)]
    got = membership.welcome_week_points_calendar(model, names=["Beatriz", "Lívia"])
    assert rows(got, "customer_name", "points") == [("Beatriz", 290.0), ("Lívia", 290.0)]


def test_cohorts(model):
    got = rows(analytics.cohort_retention(model), "cohort_month", "months_since", "active_customers", "cohort_size")
    assert got == sorted([(JAN, 0, 3, 3), (JAN, 1, 2, 3), (FEB, 0, 1, 1)], key=str)


def test_profile_and_snapshot(model):
    profiles = {r.customer_id: r for r in analytics.customer_profile(model).collect()}
    assert profiles[4].sales_count == 3 and profiles[4].favorite_product_id == 2 and profiles[4].is_member
    assert profiles[5].is_member is False and profiles[5].days_since_last == 46
    snapshot = membership.membership_status_snapshot(model, as_of="2025-02-05 00:00:00")
    assert rows(snapshot, "customer_id", "status") == [(1, "active"), (2, "never"), (3, "former"), (4, "never"), (5, "never"), (6, "never")]


def test_sales_to_a_deleted_customer(spark):
    customers = [c if c[1] != 2 else (2, 2, "Otávio", "true", "2025-02-01T00:00:00Z") for c in sc.CUSTOMERS]
    got = analytics.sales_to_deleted_customers(Model(curate(sc.raw_tables(spark, customers=customers))))
    assert rows(got) == [(2, "Otávio", at(2025, 2, 1), 3, 2, at(2025, 2, 27, 11))]
