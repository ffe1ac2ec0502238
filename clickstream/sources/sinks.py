"""Sinks: Parquet tables, labelled text lines, and a versioned store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table.

    The default refuses to replace an existing table; pass ``mode`` to
    append or overwrite deliberately.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def labelled_lines(df: DataFrame, label: str | None = None) -> DataFrame:
    """Rows as the text a print sink shows: ``label> (v1,v2,...)``, one ``value`` per row; nulls read ``null``."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    body = F.concat(F.lit("("), F.concat_ws(",", *values), F.lit(")"))
    text = F.concat(F.lit(f"{label}> "), body) if label else body
    return df.select(text.alias("value"))


def print_sink(df: DataFrame, label: str | None = None, path: str | None = None) -> None:
    """Print every row as a labelled line on stdout, or write them as text files at ``path``.

    Printing fetches one partition at a time.
    """
    lines = labelled_lines(df, label)
    if path is None:
        for row in lines.toLocalIterator():
            print(row.value)
    else:
        lines.write.mode("errorifexists").text(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def append_new(rows: DataFrame, path: str, schema: str, key: list[str]) -> None:
    """Append to the table at ``path`` the rows whose ``key`` it lacks, so that the same call may be repeated."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        rows = rows.join(spark.read.schema(schema).parquet(path), key, "left_anti")
    rows.write.mode("append").parquet(path)


class VersionedTable:
    """A table replaced by writing a new version beside the old ones.

    Versions live in ``<root>/version=<n>``; readers take the newest one that
    finished (has ``_SUCCESS``).  Nothing is deleted, so a reader never sees
    a half-written table and an earlier version stays available.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("version=") and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def latest_path(self) -> str | None:
        v = self.versions()
        return f"{self.root}/version={v[-1]}" if v else None

    def read(self) -> DataFrame | None:
        path = self.latest_path()
        return self.spark.read.parquet(path) if path else None

    def write(self, df: DataFrame) -> str:
        existing = [
            int(n.split("=", 1)[1]) for n in list_children(self.spark, self.root) if n.startswith("version=")
        ]
        path = f"{self.root}/version={max(existing, default=0) + 1}"
        df.write.mode("errorifexists").parquet(path)
        return path
