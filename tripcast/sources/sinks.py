"""Writers: month-partitioned datasets, replaceable Parquet outputs, catalog tables
and CSV exports.

Every writer goes through Spark's commit protocol, so a task lost on a dead
executor is retried and a job stopped part-way leaves nothing visible to readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------- file system

def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def make_dirs(spark: SparkSession, path: str) -> None:
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


# ------------------------------------------------------------ parquet outputs

def empty_partitions(spark: SparkSession, root: str, folders: set[str], schema: T.StructType) -> None:
    """Leave partition folders of a dataset without rows, as Parquet with ``schema``."""
    for folder in sorted(folders):
        replace_parquet(spark.createDataFrame([], schema), f"{root}/{folder}")


def write_month_partitions(df: DataFrame, root: str, partition_column: str = "month") -> None:
    """Write Parquet partitioned by ``partition_column``, replacing only the partitions written.

    Dynamic partition overwrite stages new files and swaps whole partitions at
    commit, so a rerun over the same input is idempotent, other months stay
    untouched, and a stopped run's staging files are never read back. There is
    no shuffle: every task writes the months its input split holds (landed
    files are monthly, so that is usually one), instead of funnelling each month
    through a single task.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_column)
       .parquet(root))


def replace_parquet(df: DataFrame, path: str) -> None:
    """Replace a stage's Parquet output."""
    df.write.mode("overwrite").parquet(path)


# ------------------------------------------------------------ snapshot tables
#
# A table that must be replaced while others may read it is stored as numbered,
# immutable snapshot folders, ``<root>/snapshot=000000000001`` and so on. A
# snapshot becomes current only once Spark has committed it (``_SUCCESS``), so
# readers see the old or the new rows, never a mix.

SNAPSHOT_PREFIX = "snapshot="
# Folder name that stands for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    versions = []
    for name in list_children(spark, root):
        if name.startswith(SNAPSHOT_PREFIX) and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            versions.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(versions)


def snapshot_path(root: str, version: int) -> str:
    return f"{root}/{SNAPSHOT_PREFIX}{version:012d}"


def latest_snapshot(spark: SparkSession, root: str, at_most: int | None = None) -> str | None:
    """Folder of the newest committed snapshot (no newer than ``at_most`` if given)."""
    versions = [v for v in snapshot_versions(spark, root) if at_most is None or v <= at_most]
    return snapshot_path(root, versions[-1]) if versions else None


def write_snapshot(df: DataFrame, root: str, version: int | None = None,
                   partition_by: str | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``root`` and return its folder.

    With an explicit ``version`` (a streaming batch id, say) a replay rewrites the
    same folder, which keeps the write idempotent.
    """
    spark = df.sparkSession
    if version is None:
        versions = snapshot_versions(spark, root)
        version = (versions[-1] + 1) if versions else 1
    path = snapshot_path(root, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType | None = None,
                  at_most: int | None = None) -> DataFrame:
    path = latest_snapshot(spark, root, at_most)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def point_table(spark: SparkSession, database: str, name: str, location: str,
                partition_by: str | None = None) -> None:
    """Create the catalog table ``database.name`` over ``location``, or re-point it there.

    Re-pointing is a single catalog update (one per partition for a partitioned
    table), so readers switch from the old snapshot's files to the new ones and
    never meet half-written ones. Partitions that the new snapshot lacks leave the
    catalog. A table whose partitioning differs from the new snapshot's is
    re-created instead (it is external: only the catalog entry goes, never the data).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    table = f"`{database}`.`{name}`"
    wanted = [partition_by] if partition_by else []
    if spark.catalog.tableExists(f"{database}.{name}"):
        current = [c.name for c in spark.catalog.listColumns(f"{database}.{name}") if c.isPartition]
        if current != wanted:
            spark.sql(f"DROP TABLE {table}")
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        if partition_by:
            held = {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
            switch_partitions(spark, table, partition_by, location, held)
        spark.sql(f"REFRESH TABLE {table}")
    else:
        clause = f" PARTITIONED BY ({partition_by})" if partition_by else ""
        schema = spark.read.parquet(location).schema
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                         if f.name != partition_by)
        part = f", `{partition_by}` string" if partition_by else ""
        spark.sql(f"CREATE TABLE {table} ({cols}{part}) USING parquet{clause} LOCATION '{location}'")
        if wanted:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def switch_partitions(spark: SparkSession, table: str, column: str, location: str,
                      values: set[str]) -> None:
    """Make partitions of ``table`` read the files below ``location``.

    ``values`` are the partitions to replace, as named in folders; those without
    a folder at ``location`` are dropped from the catalog, and any other folder
    there is added. The earlier files stay, so running readers can finish.
    """
    prefix = f"{column}="
    present = {name[len(prefix):] for name in list_children(spark, location) if name.startswith(prefix)}
    for value in sorted(values | present):
        key = "null" if value == NULL_PARTITION else f"'{value}'"
        spec = f"PARTITION (`{column}` = {key})"
        if value not in present:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {spec}")
            continue
        folder = f"{location}/{prefix}{value}"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {table}")


def replace_table(df: DataFrame, database: str, name: str, root: str,
                  partition_by: str | None = None) -> str:
    """Store ``df`` as a new snapshot and make the catalog table point at it."""
    path = write_snapshot(df, f"{root}/{name}", partition_by=partition_by)
    point_table(df.sparkSession, database, name, path, partition_by)
    return path


# ----------------------------------------------------------------- CSV exports

# Comma-separated with a header; quotes doubled inside quoted fields; blanks kept;
# null as an empty field; naive timestamps as 'yyyy-MM-dd HH:mm:ss' plus fraction.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def export_csv(df: DataFrame, path: str, order: tuple[Column | str, ...] = ()) -> None:
    """Write ``df`` as CSV parts under ``path``, replacing an earlier export.

    ``order`` is for small summaries: their rows go to one part, sorted so.
    """
    out = df.coalesce(1).sortWithinPartitions(*order) if order else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def decimal_comma(c: Column) -> Column:
    return F.translate(c.cast("string"), ".", ",")


def export_locale_csv(df: DataFrame, path: str) -> None:
    """CSV for spreadsheet locales: ';' between fields and ',' as the decimal mark."""
    cols = [decimal_comma(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields]
    (df.select(*cols).write.mode("overwrite")
       .options(**{**CSV_OPTIONS, "sep": ";"}).csv(path))
