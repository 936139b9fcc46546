"""Read large CSV files, splitting them across tasks where possible.

Spark can split a file only if no field contains a line break, and it preserves a CRLF inside a
field only if the line separator is set explicitly. A splittable pre-scan of the text detects both
multiline fields and line endings.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.quality.errors import FormatError
from tillhouse.tables import TEXT, extended

ENCODING = "ISO-8859-1"
MALFORMED_RECORD_COLUMN = "registro"

_FILE_PATH_COLUMN = "_metadata.file_path"
# Indexed by what follows the header before the next LF: nothing (0), CR (1), or CR and more (2).
_LINE_ENDINGS = ("\n", "\r\n", "\r")


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read CSV files, raising ``FormatError`` if any lacks a header matching ``schema``.

    A record with the wrong number of fields fails the read, which prevents misaligned columns. With
    ``keep_malformed``, its raw text is instead kept in ``registro``, which is null for other rows.
    """

    def read(line_ending: str | None) -> DataFrame:
        return spark.read.csv(
            list(paths),
            schema=(
                extended(schema, **{MALFORMED_RECORD_COLUMN: TEXT})
                if keep_malformed
                else schema
            ),
            encoding=ENCODING,
            header=True,
            enforceSchema=False,
            escape='"',
            multiLine=line_ending is not None,
            lineSep=line_ending,
            mode="PERMISSIVE" if keep_malformed else "FAILFAST",
            columnNameOfCorruptRecord=MALFORMED_RECORD_COLUMN,
        )

    multiline_files = _find_multiline_files(spark, paths, ",".join(schema.names))
    if not multiline_files:
        return read(None)
    # Path filters are pushed down to the file listing. Each multiline file must be read by a single
    # task, so rebalance its rows to restore parallelism downstream.
    multiline_dfs = (
        read(ending).where(F.col(_FILE_PATH_COLUMN).isin(files))
        for ending, files in multiline_files.items()
    )
    splittable_df = read(None).where(
        ~F.col(_FILE_PATH_COLUMN).isin(sum(multiline_files.values(), []))
    )
    return splittable_df.union(reduce(DataFrame.union, multiline_dfs).hint("rebalance"))


def _find_multiline_files(
    spark: SparkSession, paths: Sequence[str], header: str
) -> dict[str, list[str]]:
    """Return the files that may contain multiline fields, grouped by header line ending."""
    line = F.col("value")
    is_multiline = (_count_occurrences(line, '"') % 2 == 1) | (
        _count_occurrences(line, "\r") > line.endswith("\r").cast("int")
    )
    flagged_files = (
        spark.read.text(list(paths), lineSep="\n")
        .groupBy(F.col(_FILE_PATH_COLUMN).alias("file"))
        .agg(
            F.bool_or(is_multiline).alias("breaks"),
            F.max(_header_line_ending_index(line, header)).alias("ending"),
        )
        .where(F.col("breaks") | F.col("ending").isNull())
        .collect()
    )
    if header_errors := {
        f"cabecera:{row.file}": 1 for row in flagged_files if row.ending is None
    }:
        raise FormatError(header_errors)
    files_by_ending = defaultdict(list)
    for row in flagged_files:
        files_by_ending[_LINE_ENDINGS[row.ending]].append(row.file)
    return files_by_ending


def _count_occurrences(line: Column, char: str) -> Column:
    """Count occurrences of a single-byte character, using byte lengths to avoid decoding."""
    stripped_length = F.octet_length(F.replace(line, F.lit(char)))
    return F.when(
        line.contains(char), F.octet_length(line) - stripped_length
    ).otherwise(0)


def _header_line_ending_index(line: Column, header: str) -> Column:
    """Return the index in ``_LINE_ENDINGS`` of a header line's ending, or null for other lines."""
    header_pattern = ",".join(f'"?{name}"?' for name in header.split(","))
    text = F.decode(line.cast("binary"), ENCODING)
    first_char_matches = F.substring(line, 1, 1).isin(
        '"', header[0].lower(), header[0].upper()
    )
    suffix_length = F.length(
        F.regexp_extract(text, rf"(?is)^{header_pattern}(\r?.?)", 1)
    )
    return F.when(
        first_char_matches,
        F.when(text.rlike(rf"(?i)^{header_pattern}(?:\r|\z)"), suffix_length),
    )
