"""End-to-end pipeline: CSV export to warehouse to reports."""

from pyspark.sql import SparkSession

from tillhouse.plans.full_load import load_export
from tillhouse.plans.publishing import publish_reports
from tillhouse.settings import require_settings
from tillhouse.warehouse.validation import ValidationResult


def run_pipeline(
    spark: SparkSession, source: str, warehouse: str, reports: str
) -> ValidationResult:
    """Rebuild the warehouse from a CSV export, then the 18 reports from that warehouse.

    If the load fails or is rejected by validation, the existing reports are left unchanged.
    """
    require_settings(source=source, warehouse=warehouse, reports=reports)
    validation = load_export(spark, source, warehouse)
    if validation.sound:
        publish_reports(spark, warehouse, reports)
    return validation
