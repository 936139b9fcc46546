"""Purchase behavior analytics for identified customers.

Facts are aggregated per customer, or per customer and day or month, before any join or window.
This bounds the rows per key by the date range, avoiding skew from the guest customer and wholesalers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import percentage, total
from tillhouse.functions.ordering import max_struct
from tillhouse.operators.calendar import max_day
from tillhouse.operators.running import SortedRows, running_sum
from tillhouse.sources.scratch import materialize
from tillhouse.tables import TOTAL
from tillhouse.vocabulary import SALE
from tillhouse.warehouse.views import of_identified, sales

MAX_RFM_SCORE = 5


def build_customer_profiles(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each buyer's recency in days, sale invoice count, gross revenue and net revenue (``valor``)."""
    is_sale = F.col("tipo_linea") == SALE
    profiles = facts.groupBy("cliente_id").agg(
        F.max(F.when(is_sale, F.col("fecha_dia"))).alias("last_sale"),
        F.count_distinct(F.when(is_sale, F.col("invoice_no"))).alias("frecuencia"),
        total(F.when(is_sale, F.col("revenue_bruto"))).alias("revenue_bruto"),
        total("revenue_neto").alias("valor"),
    )
    return of_identified(profiles.dropna(subset="last_sale"), customers).select(
        "customer_id",
        F.datediff(max_day(facts, "fecha_dia"), "last_sale").alias("recencia"),
        "frecuencia",
        "revenue_bruto",
        "valor",
    )


def compute_rfm_scores(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the share of customers ranked lower.

    Scores are computed per distinct value, so ties always get the same score.
    """
    profiles = materialize(
        build_customer_profiles(facts, customers).drop("revenue_bruto"), "profiles"
    )
    metrics = {
        "puntaje_r": (-F.col("recencia")).cast(TOTAL),
        "puntaje_f": F.col("frecuencia").cast(TOTAL),
        "puntaje_m": F.col("valor"),
    }
    value_counts = (
        profiles.select(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("equals"))
    )
    score_lookup = (
        SortedRows.of(value_counts, ["measure"], ["merit"])
        .with_running(no_better=running_sum(F.col("equals")))
        .rows.withColumn("everyone", profiles.agg(F.count("*")).scalar())
        .withColumn(
            "score", F.expr(f"1 + {MAX_RFM_SCORE} * (no_better - equals) DIV everyone")
        )
    )
    score_lookup = materialize(score_lookup, "scores")
    scored = profiles
    for name, metric in metrics.items():
        scores = score_lookup.where(F.col("measure") == name)
        scores = scores.select("merit", F.col("score").cast("int").alias(name))
        scored = scored.withColumn("merit", metric).join(scores, "merit").drop("merit")
    return scored


def compute_cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention and gross revenue for cohorts defined by first purchase month."""
    monthly_sales = (
        sales(facts)
        .groupBy("cliente_id", month_start("fecha_utc").alias("mes"))
        .agg(total("revenue_bruto").alias("revenue_bruto"))
    )
    cohort_age = (
        (F.year("mes") - F.year("cohorte")) * 12 + F.month("mes") - F.month("cohorte")
    )
    return (
        of_identified(monthly_sales, customers)
        .withColumn("cohorte", F.min("mes").over(Window.partitionBy("cliente_id")))
        .groupBy("cohorte", cohort_age.alias("meses"))
        .agg(
            F.count("*").alias("clientes"),
            total("revenue_bruto").alias("revenue_bruto"),
        )
        .withColumn("tamano", F.max("clientes").over(Window.partitionBy("cohorte")))
        .withColumn("retencion_pct", percentage(F.col("clientes"), F.col("tamano")))
        .select(
            "cohorte", "meses", "clientes", "tamano", "retencion_pct", "revenue_bruto"
        )
    )


def build_country_history(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's country; the dimension stores only one value."""
    daily_countries = facts.groupBy(
        "cliente_id", F.col("fecha_dia").alias("desde")
    ).agg(max_struct("fecha_utc", "transaccion_id", "pais")["pais"].alias("pais"))
    customer_window = Window.partitionBy("cliente_id").orderBy("desde")
    return (
        of_identified(daily_countries, customers)
        .withColumn(
            "moved", ~F.col("pais").eqNullSafe(F.lag("pais").over(customer_window))
        )
        .where("moved")
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("version"),
            "pais",
            "desde",
            F.lead("desde").over(customer_window).alias("hasta"),
        )
        .withColumn("vigente", F.col("hasta").isNull())
    )
