"""Schemas and partitioning for the warehouse tables and their inputs.

Timestamps are ``TIMESTAMP_NTZ`` holding UTC wall time and money is ``DECIMAL``, so no result
depends on the session's time zone or on the order in which rows are summed.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DAY = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(18, 4)
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
RATE = DecimalType(5, 4)


def schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def extended(base: StructType, **columns: DataType) -> StructType:
    return StructType(base.fields + schema(**columns).fields)


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``partition_by`` maps each partition column to the SQL expression that computes it, which must
    not be null. ``id_column`` names the surrogate key, if the table has one. ``dense`` enables
    stronger compression, which is worthwhile for tables that hold every line.
    """

    name: str
    schema: StructType
    partition_by: Mapping[str, str] = field(default_factory=dict)
    id_column: str | None = None
    dense: bool = field(default=False, compare=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


REVENUES = ("revenue_bruto", "revenue_devolucion", "revenue_neto")

# Maximum number of characters that the warehouse accepts in a line's string columns.
MAX_LENGTHS = {
    "invoice_no": 50,
    "stock_code": 20,
    "customer_id": 50,
    "pais": 100,
    "fuente": 50,
}

_LINE_COLUMN_TYPES = {
    "fecha_utc": TIME,
    "fecha_dia": DAY,
    "pais": TEXT,
    "cantidad": INT,
    "precio_unitario": PRICE,
    **dict.fromkeys(REVENUES, MONEY),
    "tipo_linea": TEXT,
    "fuente": TEXT,
}
_REJECT_COLUMN_TYPES = {
    "fuente": TEXT,
    "invoice_no": TEXT,
    "stock_code": TEXT,
    "motivo": TEXT,
    "payload_original": TEXT,
}

PRODUCTS = Table(
    "dim_producto",
    schema(
        producto_id=LONG,
        stock_code=TEXT,
        nombre=TEXT,
        categoria=TEXT,
        activo=FLAG,
        fecha_creacion=TIME,
        fecha_actualizacion=TIME,
    ),
    id_column="producto_id",
)

CUSTOMERS = Table(
    "dim_cliente",
    schema(
        cliente_id=LONG,
        customer_id=TEXT,
        pais=TEXT,
        es_invitado=FLAG,
        fecha_creacion=TIME,
        fecha_actualizacion=TIME,
    ),
    id_column="cliente_id",
)

# Facts are partitioned by the sale month embedded in their natural key. Equal keys therefore
# always share a partition, and a merge can prune every month that isn't in its batch.
# The rare fact whose stored date or timestamp falls in another month goes to a separate
# subpartition, so time-range reads can prune other months without missing rows.
KEY_MONTH_PARTITIONING = {
    "periodo": "regexp_extract(natural_key, '[|]([0-9]{4}-[0-9]{2})-[0-9]{2} ')"
}
IN_KEY_MONTH = "propias"
_DATED_IN_KEY_MONTH = (
    "trunc(date(fecha_utc), 'month') = trunc(fecha_dia, 'month') "
    f"AND left(string(fecha_dia), 7) = {KEY_MONTH_PARTITIONING['periodo']}"
)

FACTS = Table(
    "fact_transacciones",
    schema(
        transaccion_id=LONG,
        natural_key=TEXT,
        invoice_no=TEXT,
        producto_id=LONG,
        cliente_id=LONG,
        **_LINE_COLUMN_TYPES,
        fecha_carga=TIME,
    ),
    partition_by=KEY_MONTH_PARTITIONING
    | {"fechas": f"if({_DATED_IN_KEY_MONTH}, '{IN_KEY_MONTH}', 'ajenas')"},
    id_column="transaccion_id",
)

REJECT_LOG = Table(
    "log_rechazos",
    schema(rechazo_id=LONG, **_REJECT_COLUMN_TYPES, fecha_carga=TIME),
    partition_by={"fuente": "fuente"},
    id_column="rechazo_id",
)

AUDIT = Table(
    "etl_auditoria",
    schema(
        auditoria_id=LONG,
        proceso=TEXT,
        fuente=TEXT,
        filas_leidas=INT,
        filas_validas=INT,
        filas_insertadas=INT,
        filas_actualizadas=INT,
        filas_rechazadas=INT,
        fecha_inicio=TIME,
        fecha_fin=TIME,
        estado=TEXT,
        mensaje=TEXT,
    ),
    id_column="auditoria_id",
)

# Audit table with 64-bit counts, for a warehouse whose runs may read 2**31 rows or more.
WIDE_AUDIT = replace(
    AUDIT,
    schema=schema(
        **{f.name: LONG if f.dataType == INT else f.dataType for f in AUDIT.schema}
    ),
)

WAREHOUSE_TABLES = (PRODUCTS, CUSTOMERS, FACTS, REJECT_LOG, AUDIT)

# Nullable columns by table.
OPTIONAL_COLUMNS = {
    PRODUCTS.name: ("nombre", "nombre_canonico"),
    CUSTOMERS.name: ("pais",),
    FACTS.name: (),
    REJECT_LOG.name: ("invoice_no", "stock_code"),
    AUDIT.name: ("fuente", "fecha_fin", "mensaje"),
}

STAGED_PRODUCTS = Table(
    "stg_producto",
    schema(stock_code=TEXT, nombre_canonico=TEXT, categoria=TEXT, activo=FLAG),
)
STAGED_CUSTOMERS = Table(
    "stg_cliente", schema(customer_id=TEXT, pais=TEXT, es_invitado=FLAG)
)
STAGED_LINES = Table(
    "stg_transacciones",
    schema(
        natural_key=TEXT,
        invoice_no=TEXT,
        stock_code=TEXT,
        customer_id=TEXT,
        **_LINE_COLUMN_TYPES,
    ),
    dense=True,
)
STAGED_REJECTS = Table("stg_rechazos", schema(**_REJECT_COLUMN_TYPES))

DROPPED_FILES = Table(
    "raw_archivos", schema(archivo=TEXT, fecha_recepcion=TIME, contenido=BYTES)
)
CATALOG_FEED = Table(
    "catalogo_productos",
    schema(stock_code=TEXT, categoria=TEXT, activo=FLAG, fecha_cambio=TIME),
)
KEYWORDS = Table(
    "categoria_palabras", schema(palabra=TEXT, categoria=TEXT, prioridad=INT)
)
