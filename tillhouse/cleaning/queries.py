"""Query entry points for each step from exports to fact lines, dimension members and rejects."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleaning import facts, lines, members, rejects, repair
from tillhouse.cleaning.rejects import QUARANTINED_LINES, RejectRules
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.tables import STAGED_REJECTS


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each export row's code, description, timestamp and customer; add its line type."""
    return lines.normalize(DataFolder(spark, data_dir).typed_rows).select(
        *lines.LINE_COLUMNS
    )


def dedup_cross_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate invoice lines across overlapping exports, preferring the historical source."""
    return lines.deduplicate(normalize_lines(spark, data_dir))


def build_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines with their revenue measures and natural key."""
    return facts.to_fact_lines(_read_valid_lines(spark, data_dir, described=False))


def build_dim_producto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products on valid lines, each named by its most frequent description."""
    return members.products(_read_valid_lines(spark, data_dir))


def build_dim_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers on valid lines, with one country each and one row for all guests."""
    return members.customers(_read_valid_lines(spark, data_dir, described=False))


def inconsistent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptions that differ from the canonical product name, with their edit distance."""
    return members.find_inconsistent_descriptions(_read_valid_lines(spark, data_dir))


def build_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced at zero or less, with the reject reason and the full line as JSON."""
    flagged = rejects.apply_price_rule(dedup_cross_source(spark, data_dir))
    return rejects.rejected(flagged).select(*STAGED_REJECTS.columns)


def reject_rules_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that would fail a load, keeping its raw export text for repair."""
    validated = rejects.validate_lines(
        DataFolder(spark, data_dir).typed_rows, RejectRules.EXTENDED
    )
    quarantine = TableStore.temporary(spark, "quarantine")
    quarantine.overwrite(QUARANTINED_LINES, rejects.rejected(validated))
    quarantine.publish()
    return quarantine.read(QUARANTINED_LINES)


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejects repaired by imputing a missing timestamp, country or code from valid lines."""
    validated = rejects.validate_lines(
        DataFolder(spark, data_dir).typed_rows, RejectRules.EXTENDED
    )
    return repair.repair_lines(materialize(validated.drop("payload_original"), "lines"))


def _read_valid_lines(
    spark: SparkSession, data_dir: str, described: bool = True
) -> DataFrame:
    rows = normalize_lines(spark, data_dir).drop("invoice_date")
    return rejects.deduplicate_and_filter_by_price(
        rows if described else rows.drop("description")
    )
