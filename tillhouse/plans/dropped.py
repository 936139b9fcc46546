"""Load CSV landing files directly into the star schema and reconcile their record counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.facts import natural_key
from tillhouse.cleaning.lines import deduplicate, normalize
from tillhouse.cleaning.rejects import apply_extended_rules
from tillhouse.functions.numbers import total
from tillhouse.plans.load import ParquetWarehouse
from tillhouse.plans.transform import stage_lines
from tillhouse.quality import gate
from tillhouse.sources import drop
from tillhouse.sources.scratch import materialize_with_metrics
from tillhouse.sources.store import TableStore, collect_partitions
from tillhouse.tables import FACTS, STAGED_LINES, STAGED_REJECTS, TOTAL
from tillhouse.warehouse.audit import RunAttempt

FILES_LOAD = "carga_archivos"


def load_files(
    staging: TableStore, warehouse: ParquetWarehouse, files: DataFrame
) -> DataFrame:
    """Load the files using the extended reject rules and return one row of metrics per file.

    Records with too few fields are padded with nulls. Those with too many, and unrecognized files,
    are quarantined in staging. A line duplicated across files is attributed to the first by name.
    """
    parsed = drop.parse_files(files, pad_short=True)
    parsed, metrics = materialize_with_metrics(
        parsed, "records", sources=F.collect_set("fuente")
    )
    attempt = RunAttempt("+".join(sorted(metrics["sources"])) or None, FILES_LOAD)
    staging.append(drop.QUARANTINED_RECORDS, parsed.where(drop.is_rejected()))

    flagged = apply_extended_rules(normalize(parsed.where(drop.is_usable())))
    deduplicated = deduplicate(flagged, carry=("archivo", "motivo", "payload_original"))
    counts, lines = stage_lines(staging, deduplicated)
    staging.publish()
    gate.enforce(
        gate.assess(staging.read(STAGED_LINES), staging.read(STAGED_REJECTS)).first()
    )
    warehouse.load(staging, counts.noted_in(attempt))

    months = collect_partitions(FACTS, staging.read(STAGED_LINES))
    return _summarize_file_load(parsed, lines, warehouse.open().read(FACTS, months))


def _summarize_file_load(
    parsed: DataFrame, lines: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count malformed, duplicate, rejected and loaded records and sum stored revenue per file."""
    status = F.col("estado")
    is_loaded = F.col("motivo").isNull()
    parse_stats = parsed.groupBy("archivo", "fuente").agg(
        F.count_if(drop.is_usable()).alias("usable"),
        F.count_if(status == drop.PADDED).alias("cortos"),
        F.count_if(status == drop.MALFORMED).alias("largos"),
    )
    load_stats = (
        lines.select("archivo", "motivo", natural_key().alias("natural_key"))
        .join(facts.select("natural_key", "revenue_neto"), "natural_key", "left")
        .groupBy("archivo")
        .agg(
            F.count_if(~is_loaded).alias("rechazadas"),
            F.count_if(is_loaded).alias("cargadas"),
            total(F.when(is_loaded, F.col("revenue_neto"))).alias("revenue_neto"),
        )
    )
    return (
        parse_stats.join(load_stats, "archivo", "left")
        .fillna(0, ["rechazadas", "cargadas"])
        .select(
            "archivo",
            "fuente",
            (F.col("usable") + F.col("largos")).alias("registros"),
            "cortos",
            "largos",
            (F.col("usable") - F.col("rechazadas") - F.col("cargadas")).alias(
                "duplicadas"
            ),
            "rechazadas",
            "cargadas",
            F.coalesce("revenue_neto", F.lit(0).cast(TOTAL)).alias("revenue_neto"),
        )
    )
