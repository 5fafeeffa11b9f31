"""Brand analytics for online marketplaces, built on Spark."""

from shelflens.plans.report.document import (
    all_brand_reports,
    as_documents,
    brand_report,
    brand_reports,
)
from shelflens.plans.report.options import ReportOptions, ReportRequest
from shelflens.session import build_session
from shelflens.sources.schemas import SourceError
from shelflens.sources.tables import Tables

__all__ = [
    "ReportOptions",
    "ReportRequest",
    "SourceError",
    "Tables",
    "all_brand_reports",
    "as_documents",
    "brand_report",
    "brand_reports",
    "build_session",
]
