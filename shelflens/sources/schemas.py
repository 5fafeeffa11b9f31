"""Source table schemas and schema validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SCORES = [
    "dq_score",
    "visibility_score",
    "availability_score",
    "buyability_score",
    "pricing_score",
]

_INT = IntegerType()
_BIGINT = LongType()
_TEXT = StringType()
_DATE = DateType()
_MONEY = DecimalType(18, 2)
_SCORE = DecimalType(9, 4)
_STARS = DecimalType(3, 1)
_UTC_TIME = TimestampNTZType()

# For each declared type, the stored types that can be losslessly read as it.
_COMPATIBLE_TYPES = {
    _BIGINT: (_INT, ShortType()),
    _INT: (ShortType(),),
    _UTC_TIME: (TimestampType(),),
}


class SourceError(ValueError):
    """Raised when a source table is invalid and would produce incorrect results."""


@dataclass(frozen=True)
class Source:
    """A source table definition: table name, schema and expected unique key.

    The key is not enforced, so jobs never rely on it; the audit measures key violations.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]

    def check(self, actual_schema: StructType) -> None:
        """Raise ``SourceError`` listing every declared column that is missing or has an incompatible type."""
        actual_types = {field.name.lower(): field.dataType for field in actual_schema}
        errors = []
        for field in self.schema:
            actual = actual_types.get(field.name)
            if actual is None:
                errors.append(f"column {field.name} is missing")
            elif not _is_compatible_type(actual, field.dataType):
                expected = field.dataType.simpleString()
                errors.append(
                    f"column {field.name} is {actual.simpleString()}, expected {expected}"
                )
        if errors:
            raise SourceError(f"{self.name}: {'; '.join(errors)}")


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        integer_digits = actual.precision - actual.scale
        return (
            actual.scale <= declared.scale
            and integer_digits <= declared.precision - declared.scale
        )
    return actual == declared or actual in _COMPATIBLE_TYPES.get(declared, ())


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Source tables keyed by role, which is also the attribute name on ``Tables``.
SOURCES = {
    "observations": Source(
        "sku_analytics",
        _build_schema(
            client_id=_BIGINT,
            channel_id=_BIGINT,
            sku=_TEXT,
            crawl_date=_DATE,
            **dict.fromkeys(SCORES, _SCORE),
            organic_impressions=_BIGINT,
            paid_impressions=_BIGINT,
            overall_impressions=_BIGINT,
            upd=_BIGINT,
            price=_MONEY,
            revenue=_MONEY,
            availability=_TEXT,
            bsr_2=_INT,
            rating=_STARS,
            rating_count=_BIGINT,
            buybox=_TEXT,
            review=_TEXT,
            loaded_at=_UTC_TIME,
        ),
        key=("client_id", "channel_id", "sku", "crawl_date"),
    ),
    "catalog": Source(
        "pfm_vcm_master",
        _build_schema(
            client_id=_BIGINT,
            channel_id=_BIGINT,
            country_code=_TEXT,
            channel_sku_id=_TEXT,
            sku_title=_TEXT,
            category=_TEXT,
            sub_category=_TEXT,
        ),
        key=("client_id", "channel_id", "country_code", "channel_sku_id"),
    ),
    "brands": Source(
        "client_level_brand_sku_mapping",
        _build_schema(
            client_id=_BIGINT, channel_id=_BIGINT, channel_sku_id=_TEXT, brand=_TEXT
        ),
        key=("client_id", "channel_id", "channel_sku_id"),
    ),
    "peers": Source(
        "comp_sku_list_month_level",
        _build_schema(
            client_id=_BIGINT,
            channel_id=_BIGINT,
            country_code=_TEXT,
            year=_INT,
            month=_INT,
            asin=_TEXT,
            prod_target=_TEXT,
            type=_TEXT,
        ),
        key=(
            "client_id",
            "channel_id",
            "country_code",
            "year",
            "month",
            "asin",
            "prod_target",
        ),
    ),
    "sellers": Source(
        "preferred_sellers",
        _build_schema(client_id=_BIGINT, seller_details=_TEXT),
        key=("client_id", "seller_details"),
    ),
    "clients": Source(
        "client_master", _build_schema(id=_BIGINT, country=_TEXT), key=("id",)
    ),
    "channels": Source(
        "channel_master", _build_schema(id=_BIGINT, name=_TEXT), key=("id",)
    ),
    "domains": Source(
        "channel_country_domain_mapping",
        _build_schema(channel_id=_BIGINT, country_code=_TEXT, url_format=_TEXT),
        key=("channel_id", "country_code"),
    ),
    "requests": Source(
        "report_requests",
        _build_schema(
            request_id=_BIGINT,
            client_id=_BIGINT,
            channel_id=_BIGINT,
            category=_TEXT,
            brand=_TEXT,
            as_of=_DATE,
            period_start=_DATE,
            requested_at=_UTC_TIME,
        ),
        key=("request_id",),
    ),
}
