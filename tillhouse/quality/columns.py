"""Not-null and length constraints for all warehouse tables, which Parquet doesn't enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.quality.errors import ConstraintError
from tillhouse.tables import INT, MAX_LENGTHS, OPTIONAL_COLUMNS, REJECT_LOG

_LENGTH_LIMITS = MAX_LENGTHS | {
    "tipo_linea": 20,
    "estado": 20,
    "categoria": 50,
    "proceso": 100,
}
# A stock code may be rejected for being too long, so the reject log has a higher limit.
_LENGTH_LIMIT_OVERRIDES = {(REJECT_LOG.name, "stock_code"): 50}


def check_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and length metrics for each column, scanning each table once.

    ``tables`` is keyed by warehouse table name.
    """
    metrics_dfs = (
        df.agg(
            F.array(*(_column_metrics(table, column) for column in df.columns)).alias(
                "columns"
            )
        )
        for table, df in tables.items()
    )
    return reduce(DataFrame.union, metrics_dfs).select(F.inline("columns"))


def enforce_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise one ``ConstraintError`` listing every column with a not-null or length violation."""
    if violations := check_columns(tables).where(F.col("violaciones") > 0).collect():
        raise ConstraintError(
            {f"{row.tabla}.{row.columna}": row.violaciones for row in violations}
        )


def _column_metrics(table: str, column: str) -> Column:
    is_required = column not in OPTIONAL_COLUMNS[table]
    limit = _LENGTH_LIMIT_OVERRIDES.get((table, column), _LENGTH_LIMITS.get(column))
    is_null = F.col(column).isNull()
    length = F.length(column) if limit else F.lit(None).cast(INT)
    return F.struct(
        F.lit(table).alias("tabla"),
        F.lit(column).alias("columna"),
        F.lit(is_required).alias("obligatoria"),
        F.lit(limit).cast(INT).alias("limite"),
        F.count("*").alias("filas"),
        F.count_if(is_null).alias("nulos"),
        F.max(length).alias("largo_max"),
        F.count_if((is_null & is_required) | (length > F.lit(limit))).alias(
            "violaciones"
        ),
    )
