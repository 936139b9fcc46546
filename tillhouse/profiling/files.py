"""Profile CSV landing files: infer layouts from their headers and detect duplicate files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.ordering import min_struct
from tillhouse.operators.joins import skew_join
from tillhouse.sources.drop import split_into_records
from tillhouse.sources.scratch import materialize
from tillhouse.tables import LONG

# The header substring that identifies each column role.
ROLE_FRAGMENTS = {
    "col_cantidad": "quantity",
    "col_precio": "price",
    "col_codigo": "code",
    "col_descripcion": "description",
    "col_cliente": "customer",
    "col_fecha": "date",
    "col_pais": "country",
}


def infer_header_roles(files: DataFrame) -> DataFrame:
    """Return each file's column and record counts, and the first header matching each role."""
    return split_into_records(files).select(
        "archivo",
        F.coalesce(F.array_size("cabecera"), F.lit(0)).alias("columnas"),
        _record_count(),
        *(
            _first_header_containing(fragment).alias(role)
            for role, fragment in ROLE_FRAGMENTS.items()
        ),
    )


def _first_header_containing(fragment: str) -> Column:
    return F.get(F.filter("cabecera", lambda name: F.lower(name).contains(fragment)), 0)


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files identical to an earlier one, along with the original. Skips files with no records.

    Each file is read once, and its SHA-256 digest is shuffled instead of its contents.
    """
    digests = materialize(
        split_into_records(files).select(
            "archivo",
            "fecha_recepcion",
            _record_count(),
            F.sha2("contenido", 256).alias("digest"),
        ),
        "digests",
    ).where(F.col("registros") > 0)
    originals = digests.groupBy("digest").agg(
        min_struct("fecha_recepcion", "archivo").alias("first")
    )
    return (
        skew_join(digests, originals, ["digest"])
        .select(
            "archivo",
            "fecha_recepcion",
            "registros",
            F.col("first.archivo").alias("original"),
        )
        .where(F.col("archivo") != F.col("original"))
    )


def _record_count() -> Column:
    return (
        F.greatest(F.array_size("registros") - 1, F.lit(0))
        .cast(LONG)
        .alias("registros")
    )
