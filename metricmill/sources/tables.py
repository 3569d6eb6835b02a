"""Reading and writing Parquet tables, and the shared work folder.

Tables are addressed by path.  Every write replaces the whole table unless a
function says otherwise, and ``partitionOverwriteMode`` is set on the writer so
that a session setting cannot turn a full replace into a partial one.

Partitioned writes are shuffled by the partition columns first, so each
partition value is written by one task as one file instead of one file per
task and value.  When a value is large (a day of a big feed), a salt of
``files_per_partition`` hash buckets spreads it over that many tasks and
files; :func:`files_per_partition` sizes the salt from the input's bytes.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Target size of one written file.
TARGET_FILE_BYTES = 256 << 20


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    d = tempfile.mkdtemp(prefix="metricmill-")
    spark.conf.set("spark.checkpoint.dir", d)
    sc.setCheckpointDir(d)
    return d


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the session's checkpoint folder, lineage cut."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cluster_for_write(df: DataFrame, partition_by: list[str] | tuple[str, ...], files_per_partition: int = 1) -> DataFrame:
    """Shuffle rows so each partition value is written by ``files_per_partition`` tasks.

    The salt is a hash of the whole row, so the split is deterministic and
    spreads a large partition value evenly.  The shuffle width is the session's
    ``spark.sql.shuffle.partitions``, given explicitly so that adaptive
    execution does not merge a small write into one task that then creates
    every partition folder in turn.
    """
    keys = [F.col(c) for c in partition_by]
    if files_per_partition > 1:
        keys.append(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition)))
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(width, *keys)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] = (),
    mode: str = "overwrite",
    files_per_partition: int = 1,
    clustered: bool = False,
) -> None:
    """Replace the table at ``path`` with ``df``, optionally partitioned.

    NULL partition values land in Spark's default partition folder and read
    back as NULL.  Partitioned rows have to be sorted by partition anyway; sorted
    by their first column too, they take less room.  ``clustered`` says that
    :func:`cluster_for_write` has dealt the rows already.
    """
    partition_by = list(partition_by)
    out = df
    if partition_by:
        first = next(c for c in df.columns if c not in partition_by)
        out = df if clustered else cluster_for_write(df, partition_by, files_per_partition)
        out = out.sortWithinPartitions(*partition_by, first)
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table, recovering partition columns from folder names.

    With a schema, columns come back in the schema's order and an empty
    partitioned table still has its columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        names = schema.fieldNames() if isinstance(schema, StructType) else [
            f.name for f in StructType.fromDDL(schema).fields
        ]
        df = df.select(*names)
    return df


def write_and_read(
    df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = (), files_per_partition: int = 1
) -> DataFrame:
    """Write ``df`` as a table and return the table as stored, in ``df``'s column order."""
    spark = df.sparkSession
    schema = df.schema
    write_table(df, path, partition_by, files_per_partition=files_per_partition)
    return read_table(spark, path, schema)


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path``, from one file-system content summary."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(conf).getContentSummary(p).getLength())


def files_per_partition(spark: SparkSession, input_path: str, partitions: int = 366,
                        target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Files per partition value so that files stay near ``target_bytes``.

    Assumes the output is about as large as the input and spread over
    ``partitions`` values (days of a year by default).
    """
    per_value = input_bytes(spark, input_path) / max(partitions, 1)
    return max(1, math.ceil(per_value / target_bytes))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none when it doesn't exist."""
    fs, p = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, p = _file_system(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file's contents, or None when there is no such file."""
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, old: str, new: str) -> None:
    fs, p = _file_system(spark, old)
    if not fs.rename(p, _file_system(spark, new)[1]):
        raise RuntimeError(f"could not rename {old} to {new}")


def delete_written(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller wrote in this run; never one that it was given."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file under ``paths`` is added, removed or rewritten.

    Only names, lengths and modification times are read, by Spark's tasks.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
    return f"{row[0]}-{row[1]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written: its job committed a ``_SUCCESS`` marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


__all__ = [
    "checkpointed",
    "child_names",
    "cluster_for_write",
    "delete_written",
    "files_digest",
    "files_per_partition",
    "fresh_path",
    "input_bytes",
    "is_complete",
    "path_exists",
    "read_table",
    "read_text",
    "rename",
    "work_dir",
    "write_and_read",
    "write_table",
    "write_text",
]
