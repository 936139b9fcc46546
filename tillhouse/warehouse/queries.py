"""Predefined warehouse operations. Writes run against a temporary copy of the warehouse."""

import logging
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleaning.queries import (
    build_dim_cliente,
    build_dim_producto,
    build_reject_log,
)
from tillhouse.functions.dates import utc_now
from tillhouse.operators.upsert import OnConflict, assign_consecutive_ids
from tillhouse.quality.constraints import split_batch
from tillhouse.session import run_concurrently
from tillhouse.sources.folder import DataFolder
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.store import TableStore, top_partition_expr, collect_partitions
from tillhouse.tables import (
    CUSTOMERS,
    FACTS,
    PRODUCTS,
    REJECT_LOG,
    STAGED_LINES,
    TOTAL,
    Table,
)
from tillhouse.warehouse import dimensions, rejects, upkeep, views
from tillhouse.warehouse.changes import diff_facts
from tillhouse.warehouse.facts import merge_facts

log = logging.getLogger(__name__)

INSERTED, UNTOUCHED = "insertada", "intacta"
MATCHED_ACTIONS = {OnConflict.UPDATE: "actualizada", OnConflict.IGNORE: "ignorada"}


def view_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored fact with its product and customer attributes."""
    data = DataFolder(spark, data_dir)
    return views.build_sales_detail(data.facts, data.products, data.customers)


def view_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross, returned and net revenue per month, with document and line counts."""
    data = DataFolder(spark, data_dir)
    return views.compute_monthly_revenue(data.facts, data.products, data.customers)


def read_sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales detail for the last 45 days, last month, and that month a year earlier."""
    warehouse = DataFolder(spark, data_dir).warehouse_copy(filed=True)
    # With no facts every period is empty, so the fallback date is arbitrary.
    latest_date = (
        warehouse.read(FACTS).agg(F.max("fecha_dia")).first()[0] or utc_now().date()
    )
    periods = {
        "ultimos_45_dias": views.Period(
            latest_date - timedelta(44), latest_date + timedelta(1)
        ),
        "mes_anterior": views.Period.month(latest_date, later=-1),
        "mes_comparable": views.Period.month(latest_date, later=-13),
    }
    details_by_period = {
        name: views.build_sales_detail(
            *views.read_star_schema_for_periods(warehouse, [period])
        )
        for name, period in periods.items()
    }
    labeled_dfs = (
        df.select(F.lit(name).alias("periodo"), "*")
        for name, df in details_by_period.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def upsert_dim_producto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported products and return the product dimension."""
    return _merge_exported_products(DataFolder(spark, data_dir), keep_categories=False)


def upsert_dim_producto_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the product dimension, preserving curated categories and active flags."""
    return _merge_exported_products(DataFolder(spark, data_dir), keep_categories=True)


def upsert_dim_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported customers and return the customer dimension."""
    warehouse = DataFolder(spark, data_dir).warehouse_copy()
    last_id = warehouse.last_id(CUSTOMERS)
    customers = materialize(build_dim_cliente(spark, data_dir), "customers")
    dimensions.merge_customers(warehouse, customers, utc_now())
    warehouse.publish()
    return with_merge_actions(warehouse, CUSTOMERS, customers, "customer_id", last_id)


def resolve_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged line's product and customer ids. A load would drop unresolved lines."""
    data = DataFolder(spark, data_dir)
    lines = dimensions.resolve_ids(
        data.read(STAGED_LINES), data.products, data.customers
    ).select(
        "natural_key",
        "stock_code",
        "customer_id",
        "producto_id",
        "cliente_id",
        "resuelta",
    )
    result_df, metrics = materialize_with_metrics(
        lines, "lines", lost=F.count_if(~F.col("resuelta"))
    )
    log.info("%d staged lines have an unknown product or customer", metrics["lost"])
    return result_df


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged key to its existing id, or to the next available id in key order."""
    data = DataFolder(spark, data_dir)
    return assign_consecutive_ids(
        data.read(STAGED_LINES),
        data.facts,
        "natural_key",
        FACTS.id_column,
        flag="es_nueva",
    )


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch's late-arriving lines and corrections, and return all facts."""
    return _merge_staged_facts(
        DataFolder(spark, data_dir), OnConflict.UPDATE, offered_only=False
    )


def insert_fact_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch without updating existing rows, and return the facts for its keys."""
    return _merge_staged_facts(
        DataFolder(spark, data_dir), OnConflict.IGNORE, offered_only=True
    )


def replace_rejects_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the reject log for each source with rejects in this run, and return the log."""
    warehouse = DataFolder(spark, data_dir).warehouse_copy()
    last_id = warehouse.last_id(REJECT_LOG)
    staged_rejects = materialize(build_reject_log(spark, data_dir), "rejects")
    rejects.replace_rejects(warehouse, staged_rejects, utc_now())
    warehouse.publish()
    return warehouse.read(REJECT_LOG).withColumn(
        "es_nuevo", F.col("rechazo_id") > last_id
    )


def reject_history_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects per file date and reason after recording all dates and rerunning the latest."""
    deliveries = DataFolder(spark, data_dir).deliveries
    store = TableStore.temporary(spark, "rejects")
    file_dates = rejects.collect_file_dates(deliveries)
    for run_dates in (file_dates, file_dates[-1:]):
        rejects.record_reject_history(store, deliveries, run_dates)
        store.publish()
    return rejects.summarize_reject_history(store.read(rejects.REJECT_HISTORY))


def retire_superseded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the daily facts that are duplicated in the historical source."""
    warehouse = DataFolder(spark, data_dir).warehouse_copy()
    superseded_df = upkeep.retire_superseded(warehouse)
    warehouse.publish()
    return superseded_df


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact changes from merging the staged batch and deleting superseded lines."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    previous_snapshot = warehouse.reopen()
    merge_facts(warehouse, _get_loadable_lines(data), utc_now())
    upkeep.retire_superseded(warehouse)
    warehouse.publish()
    return diff_facts(previous_snapshot, warehouse)


def publish_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts partitioned by source and month, then read back and summarize each partition."""
    store = TableStore.temporary(spark, "facts")
    upkeep.write_facts_by_month(store, DataFolder(spark, data_dir).facts)
    store.publish()
    return upkeep.describe_partitions(store.read(upkeep.FACTS_BY_MONTH))


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batch and return refreshed monthly revenue with each month's net change."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy(filed=True)
    lines, _ = run_concurrently(
        spark,
        lambda: _get_loadable_lines(data),
        lambda: upkeep.store_monthly_revenue(warehouse),
    )
    warehouse.publish()
    previous_df = (
        warehouse.read(upkeep.MONTHLY_REVENUE)
        .select("mes", "revenue_neto")
        .toDF("mes", "was")
    )

    merge_facts(warehouse, lines, utc_now())
    affected_months = upkeep.find_affected_months(warehouse, lines)
    upkeep.recompute_months(warehouse, affected_months)
    warehouse.publish()

    net_change = (F.col("revenue_neto") - F.coalesce("was", F.lit(0))).cast(TOTAL)
    return (
        warehouse.read(upkeep.MONTHLY_REVENUE)
        .join(previous_df, "mes", "left")
        .withColumns(
            {"afectado": F.col("mes").isin(affected_months), "cambio_neto": net_change}
        )
        .drop("was")
    )


def with_merge_actions(
    warehouse: TableStore,
    table: Table,
    incoming_df: DataFrame,
    key: str,
    last_id_before: int,
    on_conflict: OnConflict = OnConflict.UPDATE,
    offered_only: bool = False,
) -> DataFrame:
    """Read the table after a merge of ``incoming_df``, with each row's merge action in ``accion``.

    With ``offered_only``, return only rows with an incoming key and read only their partitions.
    """
    is_new = F.col(table.id_column) > last_id_before
    incoming_flag = F.lit(True).alias("offered")
    action = (
        F.when(is_new, INSERTED)
        .when(F.col("offered").isNull(), UNTOUCHED)
        .otherwise(MATCHED_ACTIONS[on_conflict])
    )
    incoming_partitions = (
        collect_partitions(table, incoming_df) if table.partition_by else None
    )
    merged_df = warehouse.read(table, incoming_partitions if offered_only else None)
    if offered_only or not table.partition_by:
        flagged_df = merged_df.join(
            incoming_df.select(key, incoming_flag),
            key,
            "inner" if offered_only else "left",
        )
    else:
        # Inserts are identified by id. Only preexisting rows in incoming partitions need the join.
        existing_df = warehouse.read(table, incoming_partitions).where(~is_new)
        in_shared_partition = top_partition_expr(table).isin(
            collect_partitions(table, existing_df)
        )
        flagged_df = (
            merged_df.where(~is_new & in_shared_partition)
            .join(
                incoming_df.where(in_shared_partition)
                .select(key, incoming_flag)
                .hint("merge"),
                key,
                "left",
            )
            .unionByName(
                merged_df.where(is_new | ~in_shared_partition), allowMissingColumns=True
            )
        )
    return flagged_df.select(
        key, action.alias("accion"), *(c for c in table.columns if c != key)
    )


def _merge_exported_products(data: DataFolder, keep_categories: bool) -> DataFrame:
    warehouse = data.warehouse_copy()
    last_id = warehouse.last_id(PRODUCTS)
    products = materialize(build_dim_producto(data.spark, data.location), "products")
    dimensions.merge_products(
        warehouse, products, utc_now(), keep_categories=keep_categories
    )
    warehouse.publish()
    return with_merge_actions(
        warehouse,
        PRODUCTS,
        dimensions.prepare_products(products),
        "stock_code",
        last_id,
    )


def _get_loadable_lines(data: DataFolder) -> DataFrame:
    staging = TableStore.temporary(data.spark, "staging")
    return split_batch(staging, data.read(STAGED_LINES), data.products, data.customers)


def _merge_staged_facts(
    data: DataFolder, on_conflict: OnConflict, offered_only: bool
) -> DataFrame:
    warehouse = data.warehouse_copy()
    lines, last_id = run_concurrently(
        data.spark, lambda: _get_loadable_lines(data), lambda: warehouse.last_id(FACTS)
    )
    merge_facts(warehouse, lines, utc_now(), on_conflict)
    warehouse.publish()
    return with_merge_actions(
        warehouse, FACTS, lines, "natural_key", last_id, on_conflict, offered_only
    )
