"""Versioned storage for output tables and models.

Overwriting a Parquet directory deletes the old data before the new data is committed. Here every write goes
to a new directory instead, and a small manifest, published last, lists the directories that make up the table.
An interrupted job commits nothing, readers never see a partial write, and nothing is ever deleted.
"""

import json
import posixpath
import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, regexp_replace
from pyspark.sql.types import StructType

from claimtrail.relational.ordering import first_per_key
from claimtrail.sources.storage import Folder, run_concurrently, get_shared_folder

MAX_PARTS = 16

# The contents of a table's manifest: parts (oldest first), schema, keys and notes (commit metadata).
Snapshot = dict[str, Any]


def _parse_part_name(uri: str) -> str:
    return posixpath.dirname(unquote(uri).rpartition("/data/")[2])


def _filter_by_keys(
    target: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``target`` to the keys in ``rows``, skipping files outside the range of the first key column."""
    min_key, max_key = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
    return target.where(col(keys[0]).between(min_key, max_key)).join(
        rows, list(keys), "left_semi"
    )


class _VersionedStore:
    """A directory in which numbered manifests under ``versions`` describe the contents of ``data``.

    Designed for a single writer. A commit that conflicts with a concurrent one fails rather than overwriting it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def version(self) -> int:
        """Return the current version number, starting at 1, or 0 if nothing has been committed."""
        filename = self._folder.last_match("versions/*.json")
        return int(filename.removesuffix(".json")) if filename else 0

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def _data(self, name: str) -> str:
        return self._folder.location(f"data/{name}")

    def _describe(self, version: int | None = None) -> dict[str, Any]:
        manifest_path = (
            f"versions/{self.version() if version is None else version:010d}.json"
        )
        if not self._folder.is_file(manifest_path):
            raise FileNotFoundError(
                f"Nothing is stored as {self._folder.location(manifest_path)}"
            )
        return json.loads(self._folder.read_bytes(manifest_path))

    def _publish(self, base_version: int, manifest: dict[str, Any]) -> None:
        self._folder.publish(
            f"versions/{base_version + 1:010d}.json", json.dumps(manifest).encode()
        )


class StoredTable(_VersionedStore):
    """A versioned Parquet table with atomic commits.

    An append or upsert writes only its own rows, as a new part. Above `MAX_PARTS`, the newest and smallest
    parts are compacted, so the large base part is rewritten only once the deltas reach half its size.

    Writes accept ``notes``: small metadata values, such as the last batch applied, that are committed
    together with the rows so a restarted job can recover its progress. If ``folder_column`` is set, the
    data is partitioned by that column.
    """

    def __init__(
        self, spark: SparkSession, path: str, folder_column: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self._folder_column = folder_column

    def note(self, name: str) -> Any:
        """Return a commit metadata value from the current version, or None if it is not set."""
        return self._describe()["notes"].get(name) if self.exists() else None

    def read(self, version: int | Snapshot | None = None) -> DataFrame:
        """Read the given version, or the current one by default. Later commits don't affect the result."""
        snapshot = self._snapshot(version)
        parts = snapshot["parts"]
        keys = snapshot.get("keys")
        if not keys or len(parts) < 2:
            return self._live(self._scan(snapshot, parts), snapshot)
        base = self._scan(snapshot, parts[:1])
        deltas = self._scan(snapshot, parts[1:])
        return self._live(
            base.join(deltas, keys, "left_anti").unionByName(
                self._newest(deltas, keys)
            ),
            snapshot,
        )

    def read_if_stored(self) -> DataFrame | None:
        """Read the current version, or return None if the table doesn't exist yet."""
        return self.read() if self.exists() else None

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Look up the stored rows that match the keys of a small batch, without shuffling the table.

        ``keys`` must be the table's upsert keys, if it has any. ``rows`` is read twice, so materialize it first.
        """
        snapshot = self._describe()
        matched = _filter_by_keys(self._scan(snapshot, snapshot["parts"]), rows, keys)
        return self._live(self._newest(matched, snapshot.get("keys")), snapshot)

    def missing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of a small, materialized batch whose keys aren't in the table."""
        if not self.exists():
            return rows
        return rows.join(self.matching(rows, keys), list(keys), "left_anti").select(
            *rows.columns
        )

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored copy."""
        return self._commit(self.version(), self.write_aside(rows), notes)

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append ``rows`` and return the updated table."""
        return self._add_part(rows, {}, notes)

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only the ``rows`` with new keys and return the updated table. ``rows`` is read once."""
        if self.exists():
            rows = rows.join(self.read(), list(keys), "left_anti").select(*rows.columns)
        return self.append(rows)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        live_column: str | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Upsert ``rows`` by ``keys``, which must be non-null, and return the updated table.

        A row whose ``live_column`` is false is a tombstone: it only deletes the existing row.
        """
        return self._add_part(
            rows, {"keys": list(keys), "live_column": live_column}, notes
        )

    def replace_where(
        self, rows: DataFrame, condition: Column, **notes: Any
    ) -> DataFrame:
        """Replace the existing rows that match ``condition`` with ``rows`` and return the updated table.

        Only parts that contain a matching row are rewritten. Do not use this on tables that receive upserts.
        """
        unchanged_parts = []
        if base_version := self.version():
            snapshot = self._describe(base_version)
            affected_rows = self._scan(snapshot, snapshot["parts"]).where(condition)
            affected_dirs = affected_rows.select(
                regexp_replace("stored_file", "[^/]*$", "")
            ).distinct()
            affected_parts = {
                _parse_part_name(uri) for (uri,) in affected_dirs.collect()
            }
            unchanged_parts = [
                part for part in snapshot["parts"] if part not in affected_parts
            ]
            retained_rows = self._scan(snapshot, sorted(affected_parts)).where(
                ~condition.eqNullSafe(True)
            )
            rows = rows.unionByName(self._live(retained_rows, snapshot))
        staged = self.write_aside(rows)
        return self._commit(
            base_version, {**staged, "parts": unchanged_parts + staged["parts"]}, notes
        )

    def record(
        self, rows: DataFrame, date_column: str, day: date, **notes: Any
    ) -> DataFrame:
        """Overwrite one day of a history table with ``rows`` and return the stored rows for that day."""
        date_filter = col(date_column) == day
        return self.replace_where(rows, date_filter, **notes).where(date_filter)

    def compact(self, sort_by: str) -> DataFrame:
        """Compact the table into one part of large files, range-partitioned by ``sort_by``, and return it."""
        base = self.version()
        return self._commit(
            base,
            self.write_aside(self.read(base).orderBy(sort_by)),
            self._describe(base)["notes"],
        )

    def write_aside(self, rows: DataFrame) -> Snapshot:
        """Stage ``rows`` without committing them. The returned snapshot can be read, or committed with `restore`."""
        # Part names sort chronologically, which determines the latest version of a row.
        part_name = f"{self.version() + 1:010d}-{uuid.uuid4().hex}"
        snapshot = {
            "parts": [part_name],
            "schema": rows.schema.jsonValue(),
            "notes": {},
        }
        if not self._folder_column:
            rows.write.parquet(self._data(part_name))
            return snapshot
        # Partition by a copy of the column so that each data file keeps the full schema.
        output_df = rows.withColumn("part", col(self._folder_column))
        output_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            self._data(part_name)
        )
        return {
            **snapshot,
            "parts": sorted(
                set(map(_parse_part_name, self.read(snapshot).inputFiles()))
            ),
        }

    def restore(self, version: int | Snapshot) -> DataFrame:
        """Make the given version or snapshot current without copying data, and return the table."""
        self._publish(self.version(), self._snapshot(version))
        return self.read()

    def annotate(self, **notes: Any) -> None:
        """Merge ``notes`` into the current commit metadata, leaving the data unchanged."""
        snapshot = self._describe()
        self.restore({**snapshot, "notes": snapshot["notes"] | notes})

    def _snapshot(self, version: int | Snapshot | None) -> Snapshot:
        return version if isinstance(version, dict) else self._describe(version)

    def _scan(self, snapshot: Snapshot, parts: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(snapshot["schema"]))
        rows = reader.parquet(*map(self._data, parts), recursiveFileLookup=True)
        return rows.withColumn("stored_file", col("_metadata.file_path"))

    @staticmethod
    def _newest(scanned: DataFrame, keys: Sequence[str] | None) -> DataFrame:
        return first_per_key(scanned, keys, [desc("stored_file")]) if keys else scanned

    @staticmethod
    def _live(scanned: DataFrame, snapshot: Snapshot) -> DataFrame:
        rows = scanned.select(*StructType.fromJson(snapshot["schema"]).names)
        return (
            rows.where(col(snapshot["live_column"]))
            if snapshot.get("live_column")
            else rows
        )

    def _add_part(
        self, rows: DataFrame, settings: dict[str, Any], notes: dict[str, Any]
    ) -> DataFrame:
        base = self.version()
        current = self._describe(base) if base else {"parts": []}
        staged = self.write_aside(rows)
        return self._commit(
            base,
            current | staged | settings | {"parts": current["parts"] + staged["parts"]},
            notes,
        )

    def _commit(
        self, base_version: int, snapshot: Snapshot, notes: dict[str, Any]
    ) -> DataFrame:
        if len(snapshot["parts"]) > MAX_PARTS and not self._folder_column:
            snapshot = self._with_newest_parts_merged(snapshot)
        self._publish(base_version, {**snapshot, "notes": notes})
        return self.read(snapshot)

    def _with_newest_parts_merged(self, snapshot: Snapshot) -> Snapshot:
        """Compact the last two parts, adding earlier parts while each is at most twice the total size after it."""
        parts = snapshot["parts"]
        sizes = [self._folder.size(f"data/{part}") for part in parts]
        start = len(parts) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        # Tombstones must be retained until they are compacted with the base part.
        deltas = self._newest(
            self._scan(snapshot, parts[start:]), snapshot.get("keys")
        ).drop("stored_file")
        compacted = self.write_aside(
            (deltas if start else self.read(snapshot)).hint("rebalance")
        )
        return {**snapshot, "parts": parts[:start] + compacted["parts"]}


class StoredModel(_VersionedStore):
    """A versioned, fitted Spark ML pipeline. The previous model stays loadable until a new one is fully saved."""

    def save(self, model: PipelineModel) -> PipelineModel:
        """Save ``model`` as the current version and return it."""
        model_dir = uuid.uuid4().hex
        model.save(self._data(model_dir))
        self._publish(self.version(), {"folder": model_dir})
        return model

    def load(self) -> PipelineModel:
        """Load the current model."""
        return PipelineModel.load(self._data(self._describe()["folder"]))


class Outputs:
    """A job's output directory. Defaults to a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(
            spark, folder or f"{get_shared_folder(spark)}/claimtrail-{uuid.uuid4().hex}"
        )

    def table(self, name: str, folder_column: str | None = None) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, self.folder.location(name), folder_column)

    def model(self, name: str) -> StoredModel:
        """Return a handle to the named model, which may not exist yet."""
        return StoredModel(self.spark, self.folder.location(name))

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return their stored copies in the same order."""
        return run_concurrently(
            self.spark,
            *(partial(self.table(name).replace, rows) for name, rows in tables.items()),
        )
