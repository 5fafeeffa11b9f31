"""The report document schema. Downstream consumers depend on the exact spelling of these field names."""

from __future__ import annotations

from shelflens.plans.report.category import MARKET_SHARE, SHARE_OF_VOICE
from shelflens.plans.report.quality import IMPRESSION_SUMS, QUALITY_FIELDS


def _decimal_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} decimal(15,2)" for name in names)


# DDL for the struct fields of each array's elements, by section.
_SECTIONS = {
    "section_1": {
        "sec1_ms_discreet_values": _decimal_fields_ddl(*MARKET_SHARE),
        "sec1_sov_discreet_values": _decimal_fields_ddl(*SHARE_OF_VOICE),
        "sec1_ms_top_brand_ranks": "brand string, ranks bigint",
        "sec1_ms_date_wise_brands": "crawl_date date, brand string, day_upd bigint, total_units bigint",
        "sec1_sov_top_brand_ranks": "brand string, ranks bigint",
        "sec1_sov_date_wise_brands": "crawl_date date, brand string, day_impressions bigint, total_impressions bigint",
        "category_waterfall_data": (
            "cat_curr_value int, cat_prev_value int, brand string, brand_change decimal(15,2), "
            "other_brands string, ms_others decimal(15,2)"
        ),
        "section3_cte_dq_data": _decimal_fields_ddl(*QUALITY_FIELDS),
    },
    "section_2": {
        "subcat_waterfall_data": (
            f"{_decimal_fields_ddl('cat_curr_value', 'cat_prev_value')}, sub_category string, "
            f"{_decimal_fields_ddl('subcat_curr_value', 'subcat_prev_value')}"
        ),
        "section2_subcat_firstbox": (
            f"name string, {_decimal_fields_ddl('curr_market_share_by_volume', 'prev_market_share_by_volume')}"
        ),
        "section2_subcat_firstbox_datechart": "sub_category string, crawl_date date, day_upd bigint",
        "sec2_brand_wise_rank": "sub_category string, brand string, brand_percent decimal(15,2)",
        "dq_sub_cat": f"sub_category string, {_decimal_fields_ddl(*QUALITY_FIELDS)}",
    },
    "section_3": {
        "top_products": (
            "sku_title string, sku string, curr_bsr bigint, prev_bsr bigint, sku_url string, rating decimal(15,1), "
            f"{_decimal_fields_ddl('curr_lates_price', 'prev_lates_price', 'curr_oos', 'prev_oos')}, "
            f"latest_review bigint, prev_review bigint, {_decimal_fields_ddl(*IMPRESSION_SUMS)}, "
            "bb_curr_authorized bigint, bb_prev_authorized bigint, bb_curr_tot bigint, bb_prev_tot bigint"
        ),
    },
}


def _section_ddl(arrays: dict[str, str]) -> str:
    return ", ".join(
        f"{name} array<struct<{fields}>>" for name, fields in arrays.items()
    )


DOCUMENT_SCHEMA = ", ".join(
    [
        "client_id bigint, report_generated_at timestamp, data_start_date date, data_end_date date",
        *(
            f"{section} struct<{_section_ddl(arrays)}>"
            for section, arrays in _SECTIONS.items()
        ),
        "channel_details array<struct<id bigint, name string>>",
    ]
)
ARRAY_PATHS = [
    *(f"{section}.{name}" for section, arrays in _SECTIONS.items() for name in arrays),
    "channel_details",
]
