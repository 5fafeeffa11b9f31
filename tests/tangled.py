"""Generate synthetic source rows with frequent edge cases and data quality issues.

Values are drawn from small sets, so ties, zero sums and exact halves are common. Any column can be null,
rows and keys are duplicated, strings vary in case, padding and script, and some dates are sentinel values.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from shelflens.sources.schemas import SCORES
from tests.rows import Rows

CLIENTS = {-1: "In", 9001: "us", 9002: None}
CHANNELS = [101, 102]
SKUS = ["A1", "a1", "A2", "B1", "B2", "C1", "C2", "D1", "É1", "😀", "Ａ", ""]
START_DATE = date(2024, 12, 22)
NUM_DAYS = 45

_BRANDS = [
    "Acme",
    " ACME ",
    "acme",
    "acme\t",
    "acne",
    "Bolt",
    "bôlt",
    "bolts",
    "Others",
    'quo"te\x1f',
    "co😀a",
    "",
]
_SELLER_LISTS = [
    '{"Shop A": 1, " SHOP A ": null, "H\\u00e4ndler": {"nested": 2}}',
    '{"": "blank"}',
    '{"shop b": 1, "cut',
    '["shop b"]',
    "{}",
]


def generate_messy_rows(seed: int = 7) -> dict[str, Rows]:
    rng = random.Random(seed)
    dates = [START_DATE + timedelta(days=n) for n in range(NUM_DAYS)]
    timestamps = [datetime(2024, 12, 25, 6) + timedelta(days=4 * n) for n in range(13)]
    shop_keys = {
        "client_id": [-1, -1, -1, 9001, 9001, 9002, 9999],
        "channel_id": [101, *CHANNELS],
    }
    countries = ["IN", "in", "iN", "US", "us", "in "]

    def generate_rows(count: int, **choices: list) -> Rows:
        rows = [
            {
                column: None if rng.random() < 0.04 else rng.choice(values)
                for column, values in choices.items()
            }
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 8)

    def to_decimals(*values: str) -> list[Decimal]:
        return [Decimal(value) for value in values]

    observations = generate_rows(
        3500,
        **shop_keys,
        sku=SKUS,
        crawl_date=[*dates, date.min, date.max],
        **{
            score: [
                *to_decimals("0", "12.345", "50", "99.99", "100") * 12,
                Decimal("100.0001"),
                None,
            ]
            for score in SCORES
        },
        organic_impressions=[0, 0, 8, 160],
        paid_impressions=[0, 23, 400],
        overall_impressions=[0, 0, 0, 0, 0, 0, 10],
        upd=[-2, 0, 0, 0, 0, 0, 0, 1, 2],
        price=to_decimals("0", "-1", "7.50", "10", "10", "10.01"),
        revenue=to_decimals("-12.75", "0", "12.75", "25.50"),
        availability=[
            "available",
            "unavailable",
            "unavailable",
            "Unavailable",
            "limited",
            "",
        ],
        bsr_2=[None, 0, 5, 70],
        rating=to_decimals("0", "4.2", "4.3", "4.3", "5", "5.1"),
        rating_count=[None, 0, 3, 12],
        buybox=["Shop A", " shop a", "shop b", "HÄNDLER", "nested", "", " "],
        review=[None, None, 'a "b",\r\nc\n'],
        loaded_at=timestamps,
    )
    requests = generate_rows(
        110,
        **shop_keys,
        category=["tea", "tea", "tea", "tea", "épicerie", "Tea", ""],
        brand=["acme", "acme", "acme", "bolt", "others", "", "Acme", "nobody"],
        as_of=[*dates[::4], date.min, date.max],
        length=[7, 7, 7, 1, 2, 25, 31, -3],
        requested_at=timestamps,
    )
    return {
        "observations": observations,
        "catalog": generate_rows(
            170,
            **shop_keys,
            country_code=countries,
            channel_sku_id=SKUS,
            sku_title=["Acme green tea", "Bolt\tblack \\ tea", "茶"],
            category=["Tea", "TEA", "tea", "tea", "Épicerie", "tea ", ""],
            sub_category=["Green", "Green", "green", "Black", "Émail", "", None],
        ),
        "brands": generate_rows(
            110, **shop_keys, channel_sku_id=SKUS, brand=[*_BRANDS, None]
        ),
        "peers": generate_rows(
            1200,
            **shop_keys,
            country_code=countries,
            year=[2024, 2025, 2025],
            month=[12, 12, 1, 1, 1, 2, 0, 13],
            asin=SKUS,
            prod_target=[*SKUS, "never seen"],
            type=["S", "S", "C", "s"],
        ),
        "sellers": generate_rows(
            14, client_id=shop_keys["client_id"], seller_details=_SELLER_LISTS
        ),
        "clients": [
            {"id": client_id, "country": country}
            for client_id, country in CLIENTS.items()
        ],
        "channels": [
            {"id": 101, "name": name} for name in ("Zed", None, "Bazaar", "Zed")
        ]
        + [{"name": "no id"}],
        "domains": [
            {
                "channel_id": 101,
                "country_code": "IN",
                "url_format": "https://b.example/",
            },
            {"channel_id": 101, "country_code": "in", "url_format": None},
            *[
                {
                    "channel_id": 101,
                    "country_code": "US",
                    "url_format": "https://a.example/",
                }
            ]
            * 2,
        ],
        "requests": [
            _build_request(request_id, row) for request_id, row in enumerate(requests)
        ],
    }


def _build_request(request_id: int, row: dict) -> dict:
    period_end = (
        START_DATE if row["as_of"] in (None, date.min, date.max) else row["as_of"]
    )
    period_start = row["length"] and period_end - timedelta(days=row["length"] - 1)
    return {**row, "request_id": request_id, "period_start": period_start}
