"""Parquet table storage with atomic commits.

Each write goes to a new subdirectory as plain Parquet and becomes visible once a small manifest
references it. An interrupted job therefore leaves the previous snapshot readable, related tables
are updated atomically, and replayed loads are detected.

Data is never deleted. ``Store.superseded`` lists the subdirectories that a retention job may remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flaretag.session import run_concurrently

ROWS = "rows"

# A load ID is either a name or a monotonically increasing number, such as a streaming batch ID.
Load = str | int

_MANIFESTS = "_manifests"


def check_table_name(name: str) -> str:
    """Validate and return ``name``. Only plain identifiers are allowed, to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"invalid table name {name!r}: use a letter, then letters, digits or '_'"
        )
    return name


@dataclass
class _Manifest:
    version: int = 0
    parts: list[str] = field(default_factory=list)
    schemas: dict[str, dict] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    load_names: list[str] = field(default_factory=list)
    last_load_number: int = -1

    def has_load(self, load_id: Load) -> bool:
        return (
            load_id <= self.last_load_number
            if isinstance(load_id, int)
            else load_id in self.load_names
        )

    def add_load(self, load_id: Load) -> None:
        if isinstance(load_id, int):
            self.last_load_number = load_id
        else:
            self.load_names.append(load_id)


class Store:
    """A single-writer store of named tables and JSON properties under one location."""

    def __init__(self, spark: SparkSession, location: str, max_parts: int = 32):
        self.spark = spark
        self.max_parts = max_parts
        self.location = location.rstrip("/")
        self._version = 0
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().version > 0

    def has_load(self, load_id: Load) -> bool:
        """Return whether the load has already been appended."""
        return self._manifest().has_load(load_id)

    def properties(self) -> dict:
        """Return the properties set by the last ``replace``."""
        return self._complete_manifest().properties

    def folders(self) -> list[str]:
        """Return the subdirectories of the current snapshot, oldest first."""
        return [f"{self.location}/{part}" for part in self._complete_manifest().parts]

    def needs_compaction(self) -> bool:
        """Return whether a read has to merge more than ``max_parts`` parts."""
        return len(self._manifest().parts) > self.max_parts

    def superseded(self) -> list[str]:
        """List the subdirectories of replaced or uncommitted writes. Call only when no writer is active."""
        statuses = self._files.globStatus(self._path(f"{self.location}/part-*-*")) or []
        unreferenced = {
            status.getPath().getName() for status in statuses if status.isDirectory()
        }
        unreferenced -= set(self._manifest().parts)
        return [f"{self.location}/{part}" for part in sorted(unreferenced)]

    def read(self, table: str = ROWS) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the returned DataFrame."""
        check_table_name(table)
        manifest = self._complete_manifest()
        if table not in manifest.schemas:
            raise ValueError(
                f"{self.location} holds {sorted(manifest.schemas)}, not {table!r}"
            )
        return self._read_parts(table, manifest.schemas[table], manifest.parts)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a store path, so that every reader resolves it the same way."""
        return self._files.makeQualified(self._path(path)).toString()

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        properties: Mapping | None = None,
        write_extra_files: Callable[[str], None] | None = None,
    ) -> None:
        """Overwrite the store with ``tables``. ``write_extra_files`` may add files to the new subdirectory."""
        version = self._manifest().version + 1
        part = self._write(version, tables)
        if write_extra_files:
            write_extra_files(f"{self.location}/{part}")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        self._commit(_Manifest(version, [part], schemas, dict(properties or {})))

    def append(self, load_id: Load, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to every table in the store, unless the load has already been committed."""
        manifest = self._manifest()
        if manifest.has_load(load_id):
            return
        if not manifest.version:
            manifest.schemas = {
                name: df.schema.jsonValue() for name, df in tables.items()
            }
        self._add_part(manifest, tables)
        manifest.add_load(load_id)
        self._commit(manifest)

    def compact(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace all parts with the equivalent ``tables``, preserving load history and properties."""
        manifest = self._complete_manifest()
        manifest.parts = []
        self._add_part(manifest, tables)
        self._commit(manifest)

    def merge_recent_parts(
        self, apply_layout: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the newest parts into one if ``max_parts`` is exceeded, calling ``apply_layout`` on each table.

        An older part is skipped while it is larger than all newer parts combined. Each row is therefore
        rewritten only a logarithmic number of times, and a small load never rewrites a large table.
        """
        manifest = self._manifest()
        if len(manifest.parts) <= self.max_parts:
            return
        sizes = [
            self._files.getContentSummary(self._path(folder)).getLength()
            for folder in self.folders()
        ]
        merge_start = next(
            (i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        manifest.parts, recent_parts = (
            manifest.parts[:merge_start],
            manifest.parts[merge_start:],
        )
        apply_layout = apply_layout or (lambda df: df.hint("rebalance"))
        tables = {
            name: apply_layout(self._read_parts(name, schema, recent_parts))
            for name, schema in manifest.schemas.items()
        }
        self._add_part(manifest, tables)
        self._commit(manifest)

    def _read_parts(self, table: str, schema: dict, parts: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*(f"{self.location}/{part}/{table}" for part in parts))

    def _add_part(self, manifest: _Manifest, tables: Mapping[str, DataFrame]) -> None:
        stored_schemas = {
            name: StructType.fromJson(s).simpleString()
            for name, s in manifest.schemas.items()
        }
        input_schemas = {name: df.schema.simpleString() for name, df in tables.items()}
        if input_schemas != stored_schemas:
            raise ValueError(
                f"{self.location} holds {stored_schemas}, but was given {input_schemas}"
            )
        manifest.version += 1
        manifest.parts.append(self._write(manifest.version, tables))

    def _write(self, version: int, tables: Mapping[str, DataFrame]) -> str:
        part = f"part-{version:010d}-{uuid.uuid4().hex[:12]}"
        paths = {
            name: f"{self.location}/{part}/{check_table_name(name)}" for name in tables
        }
        run_concurrently(
            self.spark, lambda name: tables[name].write.parquet(paths[name]), tables
        )
        return part

    def _commit(self, manifest: _Manifest) -> None:
        temp_path = self._path(f"{self.location}/{_MANIFESTS}/{uuid.uuid4().hex}.draft")
        final_path = self._manifest_path(manifest.version)
        output_stream = self._files.create(temp_path, False)
        try:
            output_stream.write(json.dumps(asdict(manifest)).encode())
        finally:
            output_stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise RuntimeError(f"another job wrote to {self.location} at the same time")

    def _manifest_path(self, version: int):
        return self._path(f"{self.location}/{_MANIFESTS}/{version:010d}.json")

    def _manifest(self) -> _Manifest:
        """Read the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        step = 1
        while step:
            if self._files.exists(self._manifest_path(self._version + step)):
                self._version, step = self._version + step, step * 2
            else:
                step //= 2
        if not self._version:
            return _Manifest()
        input_stream = self._files.open(self._manifest_path(self._version))
        try:
            return _Manifest(**json.loads(bytes(input_stream.readAllBytes())))
        finally:
            input_stream.close()

    def _complete_manifest(self) -> _Manifest:
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"nothing complete is stored at {self.location}")
        return manifest


def overwrite_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the store at ``location`` with a single table and read it back."""
    store = Store(df.sparkSession, location)
    store.replace({ROWS: df})
    return store.read()


class IncrementalTable:
    """A keyed merge-on-read table for incremental results, such as running counts or latest values.

    ``merge`` reduces rows to one per key and must accept its own output. Each load writes only its own
    merged rows, so write cost scales with the load size rather than the table size. Loads are merged
    on read and compacted into one part once there are too many.
    """

    def __init__(self, store: Store, merge: Callable[[DataFrame], DataFrame]):
        self.store = store
        self._merge = merge

    def apply(self, load_id: Load, df: DataFrame) -> None:
        """Upsert rows by key. Reapplying the same load is a no-op."""
        self.store.append(load_id, {ROWS: self._merge(df)})
        if self.store.needs_compaction():
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single part with one row per key."""
        self.store.compact({ROWS: self.read()})

    def read(self) -> DataFrame:
        """Return one row per key, as of the last committed load."""
        return self._merge(self.store.read())
