"""Batch and streaming readers that enforce the source tables' declared schemas."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimtrail.sources.schemas import INPUT_SCHEMAS, SCHEMAS
from claimtrail.sources.storage import Folder, read_parquet_columns
from claimtrail.sources.text_exports import read_export_strict

CATALOG_PREFIX = "catalog:"


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns required by its declared schema."""


def _require_columns(
    name: str, actual_columns: Collection[str], error_suffix: str = ""
) -> None:
    if missing := [
        column for column in INPUT_SCHEMAS[name].names if column not in actual_columns
    ]:
        raise MissingColumnsError(
            f"Source table {name} lacks the columns: {', '.join(missing)}{error_suffix}"
        )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of table ``name``, dropping any extra columns."""
    if df.schema == INPUT_SCHEMAS[name]:
        return df
    _require_columns(name, {column.lower() for column in df.columns})
    return df.to(INPUT_SCHEMAS[name])


def _validate_parquet_columns(
    spark: SparkSession, name: str, uris: Sequence[str]
) -> None:
    """Raise unless each Parquet file has every declared column, in its footer or as a partition column.

    Spark would otherwise fill a missing column with nulls, silently dropping the file's rows from the reports.
    """
    for uri, columns in zip(uris, read_parquet_columns(spark, uris)):
        partition_columns = {
            segment.partition("=")[0].lower()
            for segment in uri.split("/")
            if "=" in segment
        }
        _require_columns(name, columns | partition_columns, f" (in {uri})")


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read the source table ``name`` from ``catalog:<table>``, a path that ends in ``.csv``, or Parquet.

    The job fails if any file is missing a column. Text files are validated as they are read.
    """
    schema = INPUT_SCHEMAS[name]
    if location.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(location.removeprefix(CATALOG_PREFIX)), name
        )
    if location.endswith(".csv"):
        return read_export_strict(spark.read, location, schema)
    df = spark.read.schema(schema).parquet(location)
    _validate_parquet_columns(spark, name, df.inputFiles())
    return conform_to_schema(df, name)


class Sources:
    """The source tables at one location, exposed as attributes such as ``sources.order_log``.

    ``location`` is either a directory in which each table is a file or subdirectory named ``<table>.parquet``
    or ``<table>.csv``, or a database given as ``catalog:<database>``. Tables are loaded lazily, so a job needs
    only the tables it reads. A DataFrame passed by keyword overrides the table of that name.
    """

    def __init__(self, spark: SparkSession, location: str, **tables: DataFrame) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self._tables = {
            name: conform_to_schema(df, name) for name, df in tables.items()
        }
        self._checked_files: dict[str, set[str]] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"{name} is not a source table")
        if name not in self._tables:
            self._tables[name] = read_source(self.spark, name, self._location(name))
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""
        return Sources(self.spark, self._folder.path, **{**self._tables, **tables})

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a stream of incoming files. Call `check_arrivals` before each micro-batch."""
        location = self._location(name)
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if location.startswith(CATALOG_PREFIX):
            return conform_to_schema(
                reader.table(location.removeprefix(CATALOG_PREFIX)), name
            )

        basename = location.rpartition("/")[2]
        is_single_file = self._folder.is_file(basename)
        # The file stream source requires a directory or glob, so pass a single file as a glob pattern.
        stream_path = (
            self._folder.location(f"{{{basename}}}") if is_single_file else location
        )
        if basename.endswith(".csv"):
            return read_export_strict(reader, stream_path, SCHEMAS[name])
        self._checked_files[name] = set()
        self.check_arrivals()
        return (
            reader.schema(SCHEMAS[name])
            .parquet(stream_path)
            .select(*SCHEMAS[name].names)
        )

    def check_arrivals(self) -> None:
        """Raise if a Parquet file added to a streamed table since the last call is missing a column."""
        for name, checked_files in self._checked_files.items():
            current_files = set(
                self.spark.read.schema(SCHEMAS[name])
                .parquet(self._location(name))
                .inputFiles()
            )
            _validate_parquet_columns(
                self.spark, name, sorted(current_files - checked_files)
            )
            self._checked_files[name] = current_files

    def _location(self, name: str) -> str:
        if self._folder.path.startswith(CATALOG_PREFIX):
            return f"{self._folder.path}.{name}"
        return self._folder.location(
            self._folder.last_match(f"{name}.csv") or f"{name}.parquet"
        )
