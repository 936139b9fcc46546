"""A versioned set of Parquet tables that are published atomically.

Spark writes each change to a new folder. A small version manifest lists the folders that make up
every table, and creating the next manifest is the atomic commit. Data files are immutable, so
readers get snapshot isolation and a failed job leaves only unreferenced folders::

    root/_versions/0000000007.json
    root/fact_transacciones/write=<name>/periodo=2024-03/fechas=propias/part-....parquet
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder, UniqueFolder, write_new_parquet
from tillhouse.sources.literals import create_empty_df
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.tables import TEXT, Table

# The folder name that Spark gives to a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PublishConflict(RuntimeError):
    """Another writer published after this store was opened."""


@dataclass
class _TableManifest:
    """A table's data locations: its ``folders`` plus ``adopted`` data minus ``masked`` partitions.

    ``borrowed`` maps each write folder owned by another store to its base path.
    """

    schema: dict[str, Any]
    partition_by: dict[str, str]
    id_column: str | None
    folders: list[str] = field(default_factory=list)
    borrowed: dict[str, str] = field(default_factory=dict)
    adopted: str | None = None
    masked: list[str] = field(default_factory=list)
    last_id: int | None = None

    @classmethod
    def of(cls, table: Table, **kwargs: Any) -> Self:
        return cls(
            table.schema.jsonValue(),
            dict(table.partition_by),
            table.id_column,
            **kwargs,
        )


def top_partition_expr(table: Table) -> Column:
    """Return an expression for a row's top-level partition value, as a string."""
    return F.coalesce(
        F.expr(next(iter(table.partition_by.values()))).cast(TEXT), F.lit("")
    )


def collect_partitions(table: Table, df: DataFrame) -> list[str]:
    """Collect the distinct top-level partitions of ``df``, one short value per partition."""
    return [
        value for (value,) in df.select(top_partition_expr(table)).distinct().collect()
    ]


class TableStore:
    """A snapshot of the tables under ``root``, latest or at ``version``, plus unpublished changes.

    ``notes`` holds small snapshot metadata, such as the run that produced it, and is published
    with the tables. If it has a ``view`` entry, that SQL statement runs after every publish, with
    each ``{table}`` placeholder replaced by a subquery over the table's files. Different tables
    may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Folder(spark, f"{self.root}/_versions")
        file = (
            self._versions.find_last("*.json")
            if version is None
            else _version_file_name(version)
        )
        state = json.loads(self._versions.read(file)) if file else {}
        self.version: int = state.get("version", 0)
        self.notes: dict[str, Any] = state.get("notes", {})
        self._tables = {
            name: _TableManifest(**entry)
            for name, entry in state.get("tables", {}).items()
        }
        self._made: dict[str, list[UniqueFolder]] = defaultdict(list)

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty store that lasts for the lifetime of the Spark application."""
        return cls(spark, new_scratch_path(spark, label))

    def reopen(self) -> Self:
        """Open the latest published snapshot, without this instance's unpublished changes."""
        reopened = type(self)(self.spark, self.root)
        reopened._made = self._made
        return reopened

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    @property
    def tables(self) -> list[Table]:
        """The stored definitions of all tables, for callers that need to discover them."""
        return [
            Table(
                name,
                StructType.fromJson(manifest.schema),
                manifest.partition_by,
                manifest.id_column,
            )
            for name, manifest in self._tables.items()
        ]

    def declared(self, table: Table) -> Table:
        """Return the stored definition with this table's name, falling back to ``table``."""
        return next(
            (stored for stored in self.tables if stored.name == table.name), table
        )

    def create(self, table: Table) -> None:
        """Create an empty table if it doesn't exist."""
        self._tables[table.name] = self._contents(table)

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet data as the table's rows, never copying or modifying it."""
        self._tables[table.name] = _TableManifest.of(table, adopted=path)

    def borrow(self, table: Table, source: Self) -> None:
        """Shallow-clone the table from another store by referencing that store's folders."""
        manifest = self._tables[table.name] = deepcopy(source._contents(table))
        if source.root != self.root:
            write_dirs = (folder.partition("/")[0] for folder in manifest.folders)
            manifest.borrowed = (
                dict.fromkeys(write_dirs, source._base(table)) | manifest.borrowed
            )

    def state_of(self, tables: Iterable[Table]) -> dict[str, Any]:
        """Serialize the tables' current manifests, published or not, for storage in ``notes``."""
        return {table.name: asdict(self._contents(table)) for table in tables}

    def restore(self, tables: Collection[Table], state: dict[str, Any]) -> bool:
        """Restore unpublished manifests from ``state_of``. Return False if a folder is missing."""
        for table in tables:
            added = set(state[table.name]["folders"]) - set(self._folders(table))
            write_dirs = {folder.partition("/")[0] for folder in added}
            if added.difference(
                *(self._find_folders(table, write_dir) for write_dir in write_dirs)
            ):
                return False
        self._tables |= {
            table.name: _TableManifest(**deepcopy(state[table.name]))
            for table in tables
        }
        return True

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given top-level partitions. A missing table is empty."""
        return self._rows(
            table, self._folders(table, partitions), self._adopted(table, partitions)
        )

    def read_folders(
        self, table: Table, predicate: Callable[[dict[str, str]], bool]
    ) -> DataFrame:
        """Read the folders whose partition values match ``predicate``, plus all adopted rows."""
        folders = [
            folder
            for folder in self._folders(table)
            if predicate(_parse_partition_values(folder))
        ]
        return self._rows(table, folders, self._adopted(table))

    def partitions(self, table: Table) -> set[str]:
        """Return the non-empty top-level partitions. This requires a scan of any adopted data."""
        managed_partitions = set(map(_parse_top_partition, self._folders(table)))
        manifest = self._contents(table)
        if not manifest.adopted:
            return managed_partitions
        adopted_df = self.spark.read.schema(table.schema).parquet(manifest.adopted)
        return managed_partitions | set(
            collect_partitions(table, adopted_df)
        ).difference(manifest.masked)

    def differing_partitions(self, table: Table, other: Self) -> set[str] | None:
        """Return the partitions whose folders differ between two snapshots. None means all."""
        ours = self._contents(table)
        theirs = other._contents(table)
        if ours.adopted != theirs.adopted:
            return None
        folders = set(ours.folders) ^ set(theirs.folders)
        return {_parse_top_partition(folder) for folder in folders} | (
            set(ours.masked) ^ set(theirs.masked)
        )

    def last_id(self, table: Table) -> int:
        """Return the high-water mark of the table's surrogate key, or 0 if none was assigned."""
        self.create(table)
        manifest = self._tables[table.name]
        if manifest.last_id is None:
            adopted_df = self._adopted(table)
            max_id = (
                None
                if adopted_df is None
                else adopted_df.agg(F.max(table.id_column)).first()[0]
            )
            manifest.last_id = max_id or 0
        return manifest.last_id

    def append(
        self,
        table: Table,
        df: DataFrame,
        num_tasks: int | None = None,
        grouped: bool = False,
    ) -> int:
        """Append ``df`` to the table and return the row count. See ``overwrite`` for ``num_tasks``.

        Set ``grouped`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        self.create(table)
        metric_exprs = {"rows": F.count("*")}
        if table.id_column:
            metric_exprs["last_id"] = F.greatest(
                F.max(table.id_column), F.lit(self.last_id(table))
            )
        write_dir = UniqueFolder(self.spark, self._base(table), "write=")
        self._made[table.name].append(write_dir)
        df = _repartition_for_write(table, df, num_tasks, grouped)
        metrics = write_new_parquet(
            df, write_dir.location, table.partition_by, table.dense, **metric_exprs
        )
        manifest = self._tables[table.name]
        if metrics["rows"]:
            manifest.folders += self._find_folders(table, write_dir.name)
        manifest.last_id = metrics.get("last_id")
        return metrics["rows"]

    def overwrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        num_tasks: int | None = None,
    ) -> int:
        """Overwrite the table, or the given top-level partitions, and return the written row count.

        Spark sizes write tasks by bytes. Set ``num_tasks`` when writing few rows to many
        partitions, where the cost of opening files dominates.
        """
        replaced = set(self._folders(table, partitions))
        row_count = self.append(table, df, num_tasks)
        manifest = self._tables[table.name]
        active_folders = [
            folder for folder in manifest.folders if folder not in replaced
        ]
        new_manifest = _TableManifest.of(
            table, folders=active_folders, borrowed=manifest.borrowed
        )
        new_manifest.last_id = manifest.last_id
        if partitions is not None and manifest.adopted:
            new_manifest.adopted = manifest.adopted
            new_manifest.masked = sorted({*manifest.masked, *partitions})
        self._tables[table.name] = new_manifest
        return row_count

    def compact(self, table: Table) -> int:
        """Rewrite adopted data and fragmented partitions; return the number of rows rewritten."""
        if self._contents(table).adopted:
            return self.overwrite(table, self.read(table))
        writes_by_partition = defaultdict(set)
        for folder in self._folders(table):
            writes_by_partition[_parse_top_partition(folder)].add(folder.split("/")[0])
        fragmented = {
            partition
            for partition, names in writes_by_partition.items()
            if len(names) > 1
        }
        if not fragmented:
            return 0
        if not table.partition_by:
            return self.overwrite(table, self.read(table).hint("rebalance"))
        return self.overwrite(table, self.read(table, fragmented), fragmented)

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's folders this snapshot doesn't reference: replaced or never published."""
        unused = set(self._find_folders(table, "write=*")) - set(self._folders(table))
        return [f"{self._base(table)}/{folder}" for folder in sorted(unused)]

    def publish(self) -> None:
        """Commit all changes atomically, making them visible to readers."""
        version = self.version + 1
        tables = {name: asdict(manifest) for name, manifest in self._tables.items()}
        state = json.dumps({"version": version, "notes": self.notes, "tables": tables})
        try:
            self._versions.create(_version_file_name(version), state.encode())
        except FileExistsError as exc:
            raise PublishConflict(
                f"{self.root} already has a version {version}"
            ) from exc
        self.version = version
        self.point_view()

    def point_view(self) -> None:
        """Define the store's view, if it has one, over this snapshot."""
        if statement := self.notes.get("view"):
            self.spark.sql(
                statement.format_map({t.name: self._as_sql(t) for t in self.tables})
            )

    def release(self, tables: Iterable[Table]) -> None:
        """Drop the tables, publish, and delete the files that this instance wrote for them.

        Unlike every other operation, this deletes files that readers of earlier snapshots may need.
        """
        names = [table.name for table in tables]
        self._tables = {
            name: manifest
            for name, manifest in self._tables.items()
            if name not in names
        }
        self.publish()
        for name in names:
            for write_dir in self._made.pop(name, []):
                write_dir.remove()

    def _contents(self, table: Table) -> _TableManifest:
        return self._tables.get(table.name) or _TableManifest.of(table)

    def _base(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        folders = self._contents(table).folders
        if partitions is None:
            return list(folders)
        requested = set(partitions)
        return [
            folder for folder in folders if _parse_top_partition(folder) in requested
        ]

    def _by_base(
        self, table: Table, folders: list[str]
    ) -> dict[tuple[str, int], list[str]]:
        """Group folders by base path and depth so that Spark can read each group in one scan."""
        borrowed = self._contents(table).borrowed
        groups = defaultdict(list)
        for folder in folders:
            base = borrowed.get(folder.partition("/")[0], self._base(table))
            groups[base, folder.count("/")].append(folder)
        return groups

    def _rows(
        self, table: Table, folders: list[str], adopted_df: DataFrame | None
    ) -> DataFrame:
        groups = self._by_base(table, folders).items()
        dfs = [self._read_under(table, base, group) for (base, _), group in groups]
        dfs += [] if adopted_df is None else [adopted_df]
        return reduce(
            DataFrame.unionByName, dfs or [create_empty_df(self.spark, table.schema)]
        )

    def _as_sql(self, table: Table) -> str:
        """Express ``read`` as a SQL subquery. The schema must not include partition columns."""
        manifest = self._contents(table)
        groups = self._by_base(table, manifest.folders).items()
        sources = [self._files(base, *group) for (base, _), group in groups]
        if manifest.adopted:
            partition_expr = next(iter(table.partition_by.values()), "")
            mask_filters = "".join(
                f" AND ifnull(string({partition_expr}), '') != {m!r}"
                for m in manifest.masked
            )
            sources.append(f"{self._files(manifest.adopted)} WHERE true{mask_filters}")
        nulls = ", ".join(
            f"NULL::{f.dataType.simpleString()} AS {f.name}" for f in table.schema
        )
        unions = "".join(
            f" UNION ALL SELECT {', '.join(table.columns)} FROM {s}" for s in sources
        )
        return f"(SELECT {nulls} WHERE false{unions})"

    def _files(self, base: str, first: str = "", *others: str) -> str:
        """Build a SQL Parquet source over the given folders.

        One folder is passed separately because Spark logs a stack trace if its only path is a glob.
        """
        base = Folder(self.spark, base).uri
        if not others:
            return f"parquet.`{base}/{first}`"
        return f"parquet.`{base}/{{{','.join(others)}}}` WITH (path = {f'{base}/{first}'!r})"

    def _read_under(self, table: Table, base: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(table.schema).option("basePath", base)
        df = _conform_to_schema(
            table, reader.parquet(*(f"{base}/{folder}" for folder in folders))
        )
        # Spark reads an empty-string partition value back as null.
        fill_columns = {
            name
            for name in table.columns
            for f in folders
            if f"/{name}={_HIVE_DEFAULT_PARTITION}" in f
        }
        return df.fillna("", list(fill_columns)) if fill_columns else df

    def _find_folders(self, table: Table, write_glob: str) -> list[str]:
        pattern = "/".join(
            [write_glob, *(f"{column}=*" for column in table.partition_by)]
        )
        return Folder(self.spark, self._base(table)).find(pattern)

    def _adopted(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        """Read the table's adopted data, if any, excluding masked partitions.

        A single filter selects and masks, so the partition expression is evaluated once per row.
        """
        manifest = self._contents(table)
        if not manifest.adopted:
            return None
        df = self.spark.read.schema(table.schema).parquet(manifest.adopted)
        if partitions is not None:
            return df.where(
                top_partition_expr(table).isin(*set(partitions) - set(manifest.masked))
            )
        return (
            df.where(~top_partition_expr(table).isin(manifest.masked))
            if manifest.masked
            else df
        )


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_values(folder: str) -> dict[str, str]:
    """Parse ``write=.../column=value/...`` into values in the format of ``top_partition_expr``."""
    pairs = (segment.split("=", 1) for segment in folder.split("/")[1:])
    return {
        name: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, value in pairs
    }


def _parse_top_partition(folder: str) -> str:
    return next(iter(_parse_partition_values(folder).values()), "")


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Reorder and cast to the table's schema. Fail on missing columns, which Spark would null-fill."""
    if missing := set(table.columns) - set(df.columns):
        raise ValueError(f"Rows for {table.name} lack the columns {sorted(missing)}")
    return df.to(table.schema.toNullable())


def _repartition_for_write(
    table: Table, df: DataFrame, num_tasks: int | None, grouped: bool
) -> DataFrame:
    """Conform ``df`` to the schema and repartition it for few, well-sized files per partition.

    Both range partitioning and rebalancing spread a skewed partition across multiple tasks.
    """
    df = _conform_to_schema(table, df)
    if not table.partition_by:
        return df
    partition_columns = {
        name: F.expr(expr) for name, expr in table.partition_by.items()
    }
    df = df.withColumns(partition_columns)
    if grouped:
        return df
    if num_tasks:
        return df.repartitionByRange(
            num_tasks, *partition_columns, F.xxhash64(*table.columns)
        )
    return df.hint("rebalance", *partition_columns)
