"""Build the full brand report for a single request, a table of requests, or every brand."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from shelflens.functions.columns import named_columns
from shelflens.functions.dates import date_literal
from shelflens.functions.text import to_report_json
from shelflens.operators.market import MARKET_KEY, market_listings
from shelflens.operators.nesting import ArraySpec, with_nested_arrays
from shelflens.plans.report.batch import ProductBatch, as_chart_days, get_base_measures
from shelflens.plans.report.category import CATEGORY_SUMS, build_category_arrays
from shelflens.plans.report.options import ReportOptions, ReportRequest
from shelflens.plans.report.product import (
    METRIC_PARTIAL_AGGS,
    MARKET_PARTIAL_AGGS,
    build_product_arrays,
)
from shelflens.plans.report.quality import SCORE_PARTIAL_AGGS, compute_listing_scores
from shelflens.plans.report.subcategory import (
    SUBCATEGORY_BRAND_KEY,
    build_subcategory_arrays,
)
from shelflens.session import run_concurrently
from shelflens.sources.schemas import SOURCES
from shelflens.sources.tables import REPORT_TABLES, Tables, require_unique_ids
from shelflens.sources.workspace import materialize

# Top-level fields of the document. Note that data_start_date holds as_of and data_end_date holds period_start.
HEADER_COLUMNS = [
    "client_id",
    "report_generated_at",
    "data_start_date",
    "data_end_date",
]
BODY_COLUMNS = ["section_1", "section_2", "section_3", "channel_details"]


def brand_reports(
    tables: Tables, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Build one nested report per row of ``tables.requests``: ``request_id``, ``HEADER_COLUMNS`` and ``BODY_COLUMNS``.

    Observations are scanned twice: once for the sales and impressions of all listings, and once for the remaining
    columns of the requested brands' listings. The three sections are built concurrently from these two aggregates.
    """
    spark = tables.requests.sparkSession
    batch, *_ = run_concurrently(
        spark,
        lambda: ProductBatch(tables, options),
        lambda: require_unique_ids(tables, "clients"),
        lambda: require_unique_ids(tables, "requests"),
    )
    measures = get_base_measures(CATEGORY_SUMS)
    product_spans, requested_spans, _ = run_concurrently(
        spark,
        lambda: batch.product_days(MARKET_PARTIAL_AGGS, measures),
        lambda: batch.requested_spans(METRIC_PARTIAL_AGGS | SCORE_PARTIAL_AGGS),
        lambda: batch.most_products,
    )
    chart_df = as_chart_days(product_spans, SUBCATEGORY_BRAND_KEY, measures)
    scores_df = compute_listing_scores(batch, requested_spans)

    def build_section_struct(
        name: str, array_specs: Mapping[str, ArraySpec]
    ) -> DataFrame:
        return batch.section(array_specs).selectExpr(
            "request_id", f"struct({', '.join(array_specs)}) AS {name}"
        )

    # Materialize two sections while preparing the third. A single plan would spend longer in AQE replanning than running.
    category_df, subcategory_df, product_df = run_concurrently(
        spark,
        lambda: materialize(
            build_section_struct(
                "section_1", build_category_arrays(batch, chart_df, scores_df)
            )
        ),
        lambda: materialize(
            build_section_struct(
                "section_2", build_subcategory_arrays(batch, chart_df, scores_df)
            )
        ),
        lambda: build_section_struct(
            "section_3", build_product_arrays(batch, product_spans, requested_spans)
        ),
    )
    reports = (
        _build_headers(batch)
        .join(category_df, "request_id")
        .join(subcategory_df, "request_id")
        .join(product_df, "request_id")
    )
    return reports.select("request_id", *HEADER_COLUMNS, *BODY_COLUMNS)


def _build_headers(batch: ProductBatch) -> DataFrame:
    """Return each request with the report fields that do not depend on observations."""
    channels_spec = ArraySpec(
        batch.tables.channels.selectExpr("*", "id AS channel_id"),
        ["id", "name"],
        order=["name"],
    )
    return (
        with_nested_arrays(
            batch.arguments, "channel_id", {"channel_details": channels_spec}
        )
        .withColumn(
            "report_generated_at",
            lit(batch.options.generated_at or datetime.now(timezone.utc)),
        )
        .withColumnsRenamed(
            {"as_of": "data_start_date", "period_start": "data_end_date"}
        )
    )


def create_request_df(spark: SparkSession, request: ReportRequest) -> DataFrame:
    """Create a single-row requests DataFrame whose ``request_id`` is a hash of the request's six arguments."""
    column_types = {field.name: field.dataType for field in SOURCES["requests"].schema}
    argument_cols = [
        lit(value).cast(column_types[name]).alias(name)
        for name, value in asdict(request).items()
    ]
    request_id = xxhash64(lit(repr(request))).alias("request_id")
    return spark.range(0, 1, numPartitions=1).select(request_id, *argument_cols)


def brand_report(
    tables: Tables, request: ReportRequest, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """Build the report for one request as a single row. Only the request's client and channel are scanned."""
    requests = create_request_df(tables.clients.sparkSession, request)
    return brand_reports(replace(tables, requests=requests), options).drop("request_id")


def all_brand_reports(
    tables: Tables,
    as_of: date,
    period_start: date,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Build a report for every brand observed in the window, keyed by market and ``brand``."""
    brands = (
        market_listings(tables)
        .filter("brand IS NOT NULL")
        .select(*MARKET_KEY, "brand")
        .distinct()
    )
    argument_cols = named_columns(
        request_id="monotonically_increasing_id()",
        as_of=date_literal(as_of),
        period_start=date_literal(period_start),
    )
    requests = materialize(brands.select("*", *argument_cols))
    reports = brand_reports(replace(tables, requests=requests), options).drop(
        "client_id"
    )
    # A brand appears in its own waterfall if and only if it was observed in the window.
    is_observed = "array_contains(section_1.category_waterfall_data.brand, brand)"
    return (
        requests.join(reports, "request_id")
        .filter(is_observed)
        .drop("request_id", "as_of", "period_start")
    )


def as_documents(reports: DataFrame) -> DataFrame:
    """Replace the body columns with a ``report`` column holding the full JSON document."""
    return reports.withColumn(
        "report",
        expr(to_report_json(f"struct({', '.join(HEADER_COLUMNS + BODY_COLUMNS)})")),
    ).drop(*BODY_COLUMNS)


def with_json_body(reports: DataFrame) -> DataFrame:
    """Serialize each of the four body columns to JSON, for sinks that do not support nested types."""
    return reports.withColumns(
        {name: expr(to_report_json(name)) for name in BODY_COLUMNS}
    )


def run_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full report for every request."""
    return with_json_body(brand_reports(Tables.read(spark, data_dir)))


def run_all_brand_reports(
    spark: SparkSession, data_dir: str, as_of: date, period_start: date
) -> DataFrame:
    """Run the weekly job: build the full report for every brand in every market, without a requests table."""
    reports = all_brand_reports(
        Tables.read(spark, data_dir, *REPORT_TABLES), as_of, period_start
    )
    return with_json_body(reports).select(*MARKET_KEY, "brand", *BODY_COLUMNS)
