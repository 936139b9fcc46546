"""Read the shop's exports and normalize both layouts to a common schema."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.numbers import parse_price, parse_quantity
from tillhouse.functions.text import null_if_empty
from tillhouse.sources.csv_files import MALFORMED_RECORD_COLUMN, read_csv
from tillhouse.tables import DAY, INT, PRICE, TEXT, extended, schema
from tillhouse.vocabulary import DAILY, HISTORY

# The eight export fields, in the order shared by both headers, followed by the source column.
COMMON_SCHEMA = schema(
    invoice_no=TEXT,
    stock_code=TEXT,
    description=TEXT,
    quantity=INT,
    invoice_date=TEXT,
    unit_price=PRICE,
    customer_id=TEXT,
    country=TEXT,
    fuente=TEXT,
)
COMMON_COLUMNS = tuple(COMMON_SCHEMA.fieldNames())
FIELDS = COMMON_COLUMNS[:-1]


@dataclass(frozen=True)
class ExportLayout:
    """A source and the header line of its CSV files."""

    source: str
    header: str

    @property
    def csv_schema(self) -> StructType:
        return schema(**dict.fromkeys(self.header.split(","), TEXT))

    @property
    def table_schema(self) -> StructType:
        """The Parquet export schema: lowercase column names with underscores instead of spaces."""
        return schema(
            **dict.fromkeys(self.header.lower().replace(" ", "_").split(","), TEXT)
        )


DAILY_LAYOUT = ExportLayout(
    DAILY,
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
)
HISTORY_LAYOUT = ExportLayout(
    HISTORY,
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
)
LAYOUTS = (DAILY_LAYOUT, HISTORY_LAYOUT)

# The daily export schema plus the date of each row's source file.
DELIVERY_SCHEMA = extended(DAILY_LAYOUT.table_schema, fecha_archivo=DAY)


@dataclass(frozen=True)
class Export:
    """The input files or directories for one source."""

    layout: ExportLayout
    paths: tuple[str, ...]
    format: Literal["csv", "parquet"] = "csv"

    def read(self, spark: SparkSession, keep_malformed: bool = False) -> DataFrame:
        """Read raw strings with the common column names. See ``read_csv`` for error handling."""
        if self.format == "csv":
            df = read_csv(spark, self.paths, self.layout.csv_schema, keep_malformed)
        else:
            df = spark.read.schema(self.layout.table_schema).parquet(*self.paths)
            if keep_malformed:
                df = df.withColumn(MALFORMED_RECORD_COLUMN, F.lit(None).cast(TEXT))
        return standardize_columns(df, self.layout)


def standardize_columns(df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Rename the first eight columns to their common names and add the source column."""
    renamed = df.toDF(*FIELDS, *df.columns[len(FIELDS) :])
    return renamed.withColumn("fuente", F.lit(layout.source))


def read_exports(spark: SparkSession, exports: Iterable[Export]) -> DataFrame:
    """Read and union all exports as raw strings, tagging each row with its source."""
    return reduce(DataFrame.unionByName, (export.read(spark) for export in exports))


def typed(raw: DataFrame) -> DataFrame:
    """Parse quantity and price and convert empty strings to null. Never fails on invalid values.

    The raw fields are preserved in ``original`` so that rejected rows can be repaired.
    Catalyst prunes that column when it is unused.
    """
    parsed_columns = {name: null_if_empty(F.col(name)) for name in FIELDS}
    parsed_columns |= {
        "quantity": parse_quantity("quantity"),
        "unit_price": parse_price("unit_price"),
    }
    return raw.withColumns({**parsed_columns, "original": F.struct(*FIELDS)})
