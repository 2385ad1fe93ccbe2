"""Tests against hand-computed results, to catch bugs shared by a query and its SQL statement."""

import math
from datetime import date, datetime

import pytest

from cupel.marketplace import MARKETPLACE
from cupel.plans.order_checks import reconcile_payments
from cupel.sources.text_tables import TextTables
from tests.support import assert_same_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
UNKNOWN_MEMBER = (-1, None, None)

EXPECTED = {
    "gold_order_facts": [
        (
            "o1",
            "delivered",
            datetime(2024, 1, 31, 12),
            "AA",
            3.0,
            2,
            2,
            3,
            20.0,
            2.0,
            22.01,
            16 / 3,
        ),
        (
            "o2",
            "delivered",
            datetime(2024, 1, 10),
            "AA",
            0.0,
            1,
            1,
            1,
            -5.0,
            0.005,
            None,
            9.0,
        ),
        (
            "o3",
            "delivered",
            datetime(2024, 2, 10),
            "BB",
            -1.0,
            2,
            1,
            3,
            80.01,
            2.0,
            81.99,
            4.0,
        ),
        ("o4", None, datetime(2024, 3, 1), "AA", 4.0, 0, 1, 0, None, None, 7.0, None),
        (
            "o5",
            "created",
            datetime(2024, 1, 1),
            None,
            1.0,
            0,
            0,
            0,
            None,
            None,
            None,
            None,
        ),
        ("o6", "created", None, "AA", None, 0, 0, 0, None, None, None, None),
    ],
    "gold_category_monthly_revenue": [
        (JANUARY, "home", 2, 1, 20.0, 2.0),
        (JANUARY, "unknown", 1, 1, -5.0, 0.005),
        (FEBRUARY, "home", 2, 1, 80.01, 2.0),
        (None, "home", 2, 1, 4.99, 3.0),
    ],
    "gold_seller_scorecard": [
        ("s1", 4, 3, 62.49, 1, 3, 3.0),
        ("s2", 2, 2, 35.01, 1, 1, 4.0),
    ],
    "gold_delivery_by_state": [
        ("AA", JANUARY, 2, 1.5, 1.5, 1),
        ("AA", MARCH, 1, 4.0, 4.0, 0),
        (None, JANUARY, 1, 1.0, 1.0, 1),
    ],
    "gold_shipping_distance": [
        (0, 2, 1.0, 10.0),
        (250, 1, None, 40.0),
        (-1, 4, 5.005 / 3, 10.0),
    ],
    "gold_star_schema": [
        *[("o1", 1, 10.0, 1.0, 20240131, 1, "c1", "AA", 1, "s1", "AA", 1, "p1", "home")]
        * 2,
        (
            "o2",
            1,
            -5.0,
            0.005,
            20240110,
            1,
            "c1",
            "AA",
            2,
            "s2",
            "ZZ",
            2,
            "p2",
            "unknown",
        ),
        ("o3", 1, 40.0, None, 20240210, 2, "c2", "BB", 1, "s1", "AA", 1, "p1", "home"),
        ("o3", 2, 40.01, 2.0, 20240210, 2, "c2", "BB", 2, "s2", "ZZ", 1, "p1", "home"),
        ("lost", 1, 2.49, 3.0, -1, *UNKNOWN_MEMBER, 1, "s1", "AA", 1, "p1", "home"),
        (None, 1, 2.5, None, -1, *UNKNOWN_MEMBER, *UNKNOWN_MEMBER, 1, "p1", "home"),
    ],
    "buyer_golden_record": [
        ("u1", 2, "delta", "BB", datetime(2024, 3, 1), 3, 2),
        ("u2", 1, None, "AA", None, 1, 2),
    ],
    "latest_review_per_order": [
        ("o1", "r1", 5, datetime(2024, 2, 5), 4),
        ("o2", "r3", 9, None, 1),
        ("o3", "r1", 3, datetime(2024, 2, 5), 3),
        ("lost", "r5", 1, datetime(2024, 1, 1), 1),
    ],
    "payment_reconciliation": [
        ("o1", 2200, 2201, 1, "matched"),
        ("o2", -499, 0, 499, "overpaid"),
        ("o3", 8201, 8199, -2, "underpaid"),
        ("o4", None, 700, None, "no_items"),
        ("lost", 549, None, None, "no_payment"),
    ],
    "address_consistency": [
        ("customers", "agrees", 3, 1),
        ("customers", "no_zip", 1, 0),
        *(
            ("customers", outcome, 1, 1)
            for outcome in ("other_city", "other_state", "unknown_zip", "incomplete")
        ),
        *(("sellers", outcome, 1, 1) for outcome in ("agrees", "unknown_zip")),
    ],
    "price_outliers": [
        ("o3", 2, "p1", 40.01, 10.0, 7, "high"),
        ("lost", 1, "p1", 2.49, 10.0, 7, "low"),
    ],
    "geolocation_outliers": [
        (1, 91.0, 0.0, "out_of_range", None),
        (2, 0.0, 5.0, "far", 6371 * math.radians(3)),
    ],
}


@pytest.mark.parametrize("data_dir", ["worked"], indirect=True)
@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.query(name)) for name in EXPECTED]
)
def test_query_matches_hand_computed_rows(answer, data_dir, name):
    assert_same_rows(answer.rows, EXPECTED[name])


def test_payment_outcome_is_correct_when_reported_amount_overflows(spark, frame):
    amounts = {
        "a": ("1e17", "0"),
        "b": ("1e22", "0"),
        "c": ("1", "1e300"),
        "d": ("-9e16", "9e16"),
    }
    rows_by_table = {
        "order_items": [
            (order_id, "1", None, None, None, price, None)
            for order_id, (price, _) in amounts.items()
        ],
        "order_payments": [
            (order_id, "1", None, None, paid) for order_id, (_, paid) in amounts.items()
        ],
    }
    tables = TextTables(
        spark,
        MARKETPLACE,
        lambda spec: frame(spec.text_schema.toDDL(), rows_by_table[spec.name]),
    )
    expected = [
        ("a", None, 0, None, "underpaid"),
        ("b", None, 0, None, "underpaid"),
        ("c", 100, None, None, "overpaid"),
        ("d", -9 * 10**18, 9 * 10**18, None, "overpaid"),
    ]
    assert_same_rows(reconcile_payments(tables), expected)
