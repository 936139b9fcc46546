"""Data quality queries for the staged batch, the exports and the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleaning import members, rejects
from tillhouse.cleaning.lines import normalize
from tillhouse.cleaning.queries import build_fact_lines, normalize_lines
from tillhouse.quality import (
    completeness,
    constraints,
    integrity,
    monitoring,
    reconciliation,
)
from tillhouse.quality.columns import check_columns
from tillhouse.quality.control_totals import control_totals
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.tables import (
    AUDIT,
    CUSTOMERS,
    PRODUCTS,
    REJECT_LOG,
    STAGED_LINES,
    STAGED_REJECTS,
    WAREHOUSE_TABLES,
)


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check nulls and lengths per column of the warehouse tables, staged dimensions and rejects."""
    data = DataFolder(spark, data_dir)
    validated = materialize(rejects.validate_lines(data.typed_rows), "lines")
    warehouse_metrics = check_columns(
        {table.name: data.read(table) for table in WAREHOUSE_TABLES}
    )
    staging_metrics = check_columns(
        {
            PRODUCTS.name: members.products(rejects.filter_valid_lines(validated)),
            CUSTOMERS.name: members.customers(rejects.filter_valid_lines(validated)),
            REJECT_LOG.name: rejects.rejected(validated).select(
                *STAGED_REJECTS.columns
            ),
        }
    )
    return warehouse_metrics.select(F.lit("almacen").alias("origen"), "*").union(
        staging_metrics.select(F.lit("staging"), "*")
    )


def check_batch_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged batch's violations of each warehouse constraint."""
    data = DataFolder(spark, data_dir)
    batch = data.read(STAGED_LINES)
    return constraints.count_batch_violations(batch, data.products, data.customers)


def quarantine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staged batch into loadable and quarantined rows, and return each row's status."""
    data = DataFolder(spark, data_dir)
    staging = TableStore.temporary(spark, "staging")
    constraints.split_batch(
        staging, data.read(STAGED_LINES), data.products, data.customers
    )
    classified = staging.read(constraints.LOADABLE_LINES).union(
        staging.read(constraints.QUARANTINED_LINES)
    )
    return classified.select("natural_key", "pais", "veredicto", "copias")


def check_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations, inconsistent amounts and unused dimension rows in the warehouse."""
    data = DataFolder(spark, data_dir)
    return integrity.audit_warehouse(
        data.facts, data.products, data.customers, data.read(AUDIT)
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlap and mismatches between the daily and historical exports by month."""
    return reconciliation.compare_sources(normalize_lines(spark, data_dir))


def export_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export row counts and amounts by source, month and load outcome."""
    return control_totals(normalize_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays by sale date, to show when a day's figures are final."""
    return reconciliation.arrival_delays(
        normalize(DataFolder(spark, data_dir).deliveries)
    )


def missing_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each export's invoice numbers and whether the other export covers them."""
    return completeness.find_invoice_gaps(DataFolder(spark, data_dir).raw_rows)


def delivery_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily file's row count, flagging missing files and unusual volumes."""
    return completeness.check_file_volumes(DataFolder(spark, data_dir).deliveries)


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by day, the fact inserts and updates that loading the exports would produce."""
    facts = DataFolder(spark, data_dir).facts
    return reconciliation.preview_load(build_fact_lines(spark, data_dir), facts)


def audit_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts, final status, reject rate and days since the last success by job and day."""
    return monitoring.summarize_run_health(DataFolder(spark, data_dir).read(AUDIT))


def reject_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reject log by source, reason and country."""
    return monitoring.summarize_rejects(DataFolder(spark, data_dir).read(REJECT_LOG))


def rejected_sales_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for each sale rejected as unpriced, using the product's last known price."""
    data = DataFolder(spark, data_dir)
    return monitoring.value_unpriced_sales(
        data.read(REJECT_LOG), data.facts, data.products
    )
