"""Reading warehouse tables and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one warehouse table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table over JDBC, split into parallel range reads.

    With ``partition_column`` (a numeric key such as ``*_rk``) and its bounds, Spark
    issues ``partitions`` range queries in parallel instead of one full scan.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions))
        )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several warehouse tables from one folder, keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and new table versions below it, so it must be
    reachable from every executor (HDFS, object store or a shared mount).
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        # A single-machine session has no cluster to share with: a private temporary
        # folder is enough, and it is only chosen when nothing else was configured.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martsmith-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return f"{shared_folder(spark)}/martsmith/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store ``path`` names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result by writing it to the checkpoint folder.

    Used between iterations and before a result is read by several later steps, so a
    lost executor recomputes from the saved files rather than from the start.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
