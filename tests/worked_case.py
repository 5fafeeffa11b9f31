"""Example dataset small enough to verify its report by hand. All names and values are synthetic."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from decimal import Decimal

from shelflens import ReportRequest
from shelflens.sources.schemas import SCORES
from tests.rows import Rows

REQUEST = ReportRequest(
    1, 1, "vitamins", "acme", as_of=date(2023, 5, 2), period_start=date(2023, 4, 26)
)

# Fields: SKU, crawl date (MM-DD), units, revenue, price, organic, paid and overall impressions, score,
# availability, buy box seller, rating and rating count.
_OBSERVATIONS = [
    (
        "A1",
        "04-25",
        10,
        100,
        10,
        100,
        50,
        150,
        60,
        "available",
        "Acme Store",
        "4.0",
        10,
    ),
    (
        "A1",
        "04-26",
        12,
        120,
        10,
        100,
        300,
        400,
        80,
        "available",
        "ACME STORE",
        "4.2",
        12,
    ),
    (
        "A1",
        "05-02",
        8,
        80,
        None,
        200,
        300,
        500,
        90,
        "unavailable",
        "Reseller",
        "4.4",
        15,
    ),
    ("A2", "05-01", 3, 60, 20, 100, 0, 100, None, None, None, None, 7),
    ("B1", "04-03", 999, 999, 1, 999, 999, 999, 50, "available", None, "4.0", 1),
    ("B1", "04-25", 30, 300, 10, 200, 150, 350, 50, "available", None, "4.0", 1),
    ("B1", "04-27", 100, 700, 7, 400, 400, 800, 50, "available", None, "4.0", 1),
    ("C1", "04-28", 37, 40, 1, 200, 0, 200, 50, "available", None, "4.0", 1),
    ("D1", "04-19", 37, 100, 3, 100, 50, 150, 50, "available", None, "4.0", 1),
    ("E1", "04-04", 500, 500, 1, 0, 0, 10, 50, "available", None, "4.0", 1),
    ("X1", "04-27", 999, 999, 1, 999, 999, 999, 50, "available", None, "4.0", 1),
]
_SUB_CATEGORIES = {
    "A1": "core",
    "B1": "core",
    "C1": "core",
    "X1": "core",
    "A2": "kids",
    "D1": "kids",
    "E1": "kids",
}
_BRANDS = {
    "A1": " Acme ",
    "A2": "ACME",
    "B1": "Bolt",
    "C1": "Cora",
    "D1": "Dune",
    "E1": "Echo",
}


def build_example_rows(entity_id: int = 1) -> dict[str, Rows]:
    """Return example rows for each source table, using ``entity_id`` as the client, channel and request ID."""
    shop_keys = {"client_id": entity_id, "channel_id": entity_id, "country_code": "IN"}
    return {
        "observations": [
            shop_keys | _build_observation(*values) for values in _OBSERVATIONS
        ],
        "catalog": [
            shop_keys
            | {
                "channel_sku_id": sku,
                "sku_title": sku,
                "category": "Vitamins",
                "sub_category": sub_category,
            }
            for sku, sub_category in _SUB_CATEGORIES.items()
        ],
        "brands": [
            shop_keys | {"channel_sku_id": sku, "brand": brand}
            for sku, brand in _BRANDS.items()
        ],
        "peers": [
            shop_keys
            | {
                "year": 2023,
                "month": month,
                "asin": sku,
                "prod_target": peer,
                "type": peer_type,
            }
            for month, sku, peer, peer_type in [
                (4, "A1", "A1", "S"),
                (4, "A1", "B1", "C"),
                (5, "A2", "A2", "S"),
            ]
        ],
        "sellers": [shop_keys | {"seller_details": '{"Acme Store":"own"}'}],
        "clients": [{"id": entity_id, "country": "In"}],
        "channels": [{"id": entity_id, "name": "market"}],
        "domains": [shop_keys | {"url_format": "https://shop.example/p/"}],
        "requests": [asdict(REQUEST) | shop_keys | {"request_id": entity_id}],
    }


def _build_observation(
    sku,
    month_day,
    units,
    revenue,
    price,
    organic,
    paid,
    overall,
    score,
    availability,
    seller,
    rating,
    rating_count,
):
    return {
        "sku": sku,
        "crawl_date": date.fromisoformat(f"2023-{month_day}"),
        **dict.fromkeys(SCORES, score),
        "organic_impressions": organic,
        "paid_impressions": paid,
        "overall_impressions": overall,
        "upd": units,
        "price": price,
        "revenue": revenue,
        "availability": availability,
        "bsr_2": 1,
        "rating": rating and Decimal(rating),
        "rating_count": rating_count,
        "buybox": seller,
    }
