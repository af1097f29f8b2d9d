"""Shared storage, accessible to all executors, for small control files and intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, cached_property, partial
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOOTER_READER_THREADS = 32

T = TypeVar("T")

_SCRATCH_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar(
    "scratch_removals", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared working folder. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="claimtrail-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new scratch table in the shared folder and read them back.

    This truncates the lineage, and the result survives executor loss. Unlike a checkpoint, it also gives
    Spark accurate size statistics, so the result is broadcast if and only if it is small. The table is
    retained until the enclosing `scratch_scope` or the application exits.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the small result of a multi-step computation and delete its intermediate files.

    Shuffle files are deleted as each step finishes, and scratch tables once the result has been written.
    """
    scratch_folder = create_scratch_folder(spark)
    with ExitStack() as stack:
        stack.callback(
            spark.conf.set,
            _SHUFFLE_CLEANUP_SETTING,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        stack.enter_context(scratch_scope())
        return _write_and_read(build_df(), scratch_folder)


def _write_and_read(rows: DataFrame, scratch_folder: "Folder") -> DataFrame:
    rows.write.parquet(scratch_folder.location("rows"))
    return rows.sparkSession.read.schema(rows.schema).parquet(
        scratch_folder.location("rows")
    )


def create_scratch_folder(spark: SparkSession) -> "Folder":
    """Create a subfolder of the shared folder that is deleted when its `scratch_scope` or the application exits."""
    return Folder(spark, get_shared_folder(spark)).new_scratch_folder(
        _SCRATCH_CLEANUP_STACK.get()
    )


def write_application_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file that executors can fetch until the application exits, and return its URI."""
    folder = Folder(spark, get_shared_folder(spark)).new_scratch_folder(None)
    folder.publish(name, content)
    return folder.uri(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Intended for long-running applications."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _SCRATCH_CLEANUP_STACK.reset, _SCRATCH_CLEANUP_STACK.set(cleanup_stack)
        )
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def read_parquet_columns(
    spark: SparkSession, uris: Sequence[str]
) -> list[frozenset[str]]:
    """Return the lowercase column names of each Parquet file, reading the footers concurrently."""
    get_jvm_class = partial(getattr, spark._jvm)
    path_class = get_jvm_class("org.apache.hadoop.fs.Path")
    uri_class = get_jvm_class("java.net.URI")
    read_footer = get_jvm_class(
        "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter
    skip_row_groups = get_jvm_class(
        "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    hadoop_conf = spark._jsc.hadoopConfiguration()
    columns_by_schema = {}

    def read_columns(uri: str) -> frozenset[str]:
        schema = (
            read_footer(hadoop_conf, path_class(uri_class(uri)), skip_row_groups)
            .getFileMetaData()
            .getSchema()
        )
        if (schema_key := schema.toString()) not in columns_by_schema:
            columns_by_schema[schema_key] = frozenset(
                schema.getFieldName(i).lower() for i in range(schema.getFieldCount())
            )
        return columns_by_schema[schema_key]

    if len(uris) < 2:
        return list(map(read_columns, uris))
    with ThreadPoolExecutor(_FOOTER_READER_THREADS) as pool:
        return list(pool.map(read_columns, uris))


class Folder:
    """A folder on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")

    def location(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return (
            self._file_system.makeQualified(self._hadoop_path(name))
            .toUri()
            .toASCIIString()
        )

    def new_scratch_folder(self, cleanup_stack: ExitStack | None) -> "Folder":
        """Create a unique subfolder, deleted when ``cleanup_stack`` closes or, if it is None, on application exit."""
        name = f"claimtrail-scratch-{uuid.uuid4().hex}"
        scratch_path = self._hadoop_path(name)
        self._file_system.mkdirs(scratch_path)
        if cleanup_stack:
            cleanup_stack.callback(self._file_system.delete, scratch_path, True)
        else:
            self._file_system.deleteOnExit(scratch_path)
        return Folder(self._spark, self.location(name))

    def is_file(self, name: str) -> bool:
        """Return whether the entry exists and is a file."""
        return self._file_system.isFile(self._hadoop_path(name))

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes, including any nested files."""
        return self._file_system.getContentSummary(self._hadoop_path(name)).getLength()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None if nothing matches."""
        matches = self._file_system.globStatus(self._hadoop_path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_bytes(self, name: str) -> bytes:
        """Read the contents of a small file."""
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_path = self._hadoop_path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._hadoop_path(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.location(name)} was published by another writer"
            )

    def _hadoop_path(self, name: str) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self.location(name)
        )

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path("").getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )
