"""Utilities for shared cluster storage and for size-based broadcast and repartitioning decisions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS_SETTING = "spark.tidewire.maxBroadcastRows"
MIN_SLICE_ROWS_SETTING = "spark.tidewire.minSliceRows"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS_SETTING, "500000"))


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice when splitting a skewed key."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, "25000"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tidewire-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration as ``spark`` but without its temporary views or streams."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` and ``FileSystem`` for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in ``directory`` that match a glob pattern or contain a match.

    Matches are fetched from the JVM as one string, since a Py4J call per match would take seconds for a few thousand.
    """
    glob_path, file_system = resolve_hadoop_path(spark, f"{directory}/{pattern}")
    if not (statuses := file_system.globStatus(glob_path)):
        return []
    apache = spark.sparkContext._jvm.org.apache
    joined_paths = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    subpath_regex = "/[^/,]+" * pattern.count("/")
    return sorted(
        re.findall(rf"/([\w=.-]+){subpath_regex}(?=,[\w+.-]+:/|}}\Z)", joined_paths)
    )


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to any file system that Spark supports. Raise if the file already exists."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute a small DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so that it is computed once and later reads can prune columns."""
    return materialize_result(lambda: df)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables that it materialized."""
    with temporary_tables():
        df = compute()
        spark = df.sparkSession
        path = new_folder(spark, "rows")
        df.write.parquet(path)
    if (cleanup_stack := _cleanup.get()) is not None:
        hadoop_path, file_system = resolve_hadoop_path(spark, path)
        cleanup_stack.callback(file_system.delete, hadoop_path, True)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote in the block. No result may depend on them afterwards."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def release_freed_memory(spark: SparkSession) -> str | None:
    """Release unused native memory from this process's Arrow pool and the session's JVM to the operating system.

    Their allocators retain freed memory, so usage would keep growing in a session that plans hundreds of steps.
    Return the JVM's report, or ``None`` if it can't trim its native heap.
    """
    pa.default_memory_pool().release_unused()
    gateway = spark.sparkContext._gateway
    java_lang = gateway.jvm.java.lang
    jmx = gateway.jvm.javax.management
    try:
        # Py4J can't access methods on the platform MBeanServer's implementation class, so use its interface.
        methods = java_lang.Class.forName("javax.management.MBeanServer").getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        arguments = gateway.new_array(
            java_lang.Object, invoke_method.getParameterCount()
        )
        arguments[0] = jmx.ObjectName("com.sun.management:type=DiagnosticCommand")
        arguments[1] = "systemTrimNativeHeap"
        return invoke_method.invoke(
            java_lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JError:
        return None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if it is within the row limit, otherwise a sort-merge join.

    Only the row count is checked, so the rows should be narrow.
    """
    df = checkpoint(df)
    if df.count() <= get_max_broadcast_rows(df.sparkSession):
        return broadcast(df)
    return df.hint("merge")


def get_small_table_parallelism(spark: SparkSession, path: str) -> int | None:
    """Return the partition count to use before expensive per-row work, or ``None`` to skip repartitioning.

    Spark gives every task at least 4 MB, so a table of a few megabytes leaves most cores idle. Larger tables
    get enough parallelism from the scan, and smaller ones aren't worth a shuffle.
    """
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    size_mb = file_system.getContentSummary(hadoop_path).getLength() / 2**20
    num_cores = spark.sparkContext.defaultParallelism
    return min(num_cores, int(4 * size_mb)) if 1 <= size_mb < 2 * num_cores else None


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
