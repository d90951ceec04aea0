"""Writing result tables: full refresh, keyed merge and run manifests.

Tables are plain Parquet folders. A write is a full refresh of one folder and
the returned DataFrame reads the written files back, which also cuts the
lineage of long plans. A job never writes over a folder it reads.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

#: Long random ids are a large part of the tables; this codec packs them, which Spark's default one doesn't.
COMPRESSION = "zstd"


def join_path(*parts: str) -> str:
    """Join path parts with ``/``; works for local paths and URIs alike."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Raises when the session names none: a folder of the driver's own would be
    out of the executors' reach.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder


def table_root(spark: SparkSession, source_folder: str, namespace: str = "plateflow") -> str:
    """Folder for the tables derived from one source folder.

    Lives under the shared checkpoint folder, keyed by a digest of the source
    path so that results of different inputs never overwrite each other.
    """
    digest = hashlib.sha1(source_folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return join_path(shared_folder(spark), namespace, digest)


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; any other trouble with it raises."""
    files, at = _located(spark, path)
    return files.exists(at)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; none if it doesn't exist, while any other trouble with it raises."""
    files, at = _located(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(at)] if files.exists(at) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; raises if ``path`` exists."""
    files, at = _located(spark, path)
    files.create(at, False).close()


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Full refresh of the table at ``path``; returns the written rows read back.

    Rerunning with the same input rewrites the same rows, so the step is
    idempotent. Use a fresh ``path`` when ``df`` reads from ``path`` itself.
    """
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.parquet(path)


def merge_by_key(target: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Keyed merge: keep target rows whose key is not in ``updates``, then add every update.

    Matched rows are replaced entirely, NULLs included; new keys are inserted.
    Merging the same updates twice gives the same rows. The anti join and the
    union shuffle only on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))
