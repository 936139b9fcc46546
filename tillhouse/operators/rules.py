"""Named row-level validation rules. Each is a predicate: true is a violation, null is not."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule that the row violates, or null if there is none."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Count violations per rule (``regla``, ``violaciones``) in one scan with no wide shuffle."""
    return aggregate_violations(
        df, {name: F.count_if(is_violated) for name, is_violated in rules.items()}
    )


def count_duplicates(df: DataFrame, key: str, rule_name: str) -> DataFrame:
    """Count rows that duplicate a ``key`` value and report them as violations of ``rule_name``."""
    return aggregate_violations(df, {rule_name: F.count(key) - F.count_distinct(key)})


def aggregate_violations(df: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    """Evaluate the named aggregates and return one (``regla``, ``violaciones``) row for each."""
    by_rule = F.map_from_arrays(
        F.lit(list(count_exprs)), F.array(*count_exprs.values())
    )
    aggregated = df.agg(by_rule.alias("by_rule"))
    return aggregated.select(F.explode("by_rule").alias("regla", "violaciones"))
