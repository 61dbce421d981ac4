"""Path-based Parquet tables.

A table is a folder of Parquet files.  ``create_table_if_missing`` and
``replace_table`` give the two DDL behaviours of a load target; ``append`` adds
rows matched by column name; ``commit`` / ``current`` keep numbered versions of
a table that is rewritten (upserts, history merges) so readers always see a
complete version and a failed run leaves the previous one in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hadoop_folder(spark: SparkSession, path: str):
    """``path`` and the file system it lies on, as Hadoop objects."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is there, on whatever store it names."""
    place, store = hadoop_folder(spark, path)
    return store.exists(place)


def data_files(spark: SparkSession, path: str) -> set[str]:
    """The files that hold the rows of the table at ``path``."""
    place, store = hadoop_folder(spark, path)
    names = [entry.getPath() for entry in store.listStatus(place) if entry.isFile()]
    return {name.toString() for name in names if not name.getName().startswith(("_", "."))}


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def small_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few literal rows (a load log, a per-file count) as a one-partition
    frame built from expressions, so writing it is a single small task."""
    if not rows:
        return empty_frame(spark, schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def replace_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Replace whatever is at ``path`` with an empty table of ``schema``."""
    empty_frame(spark, schema).write.mode("overwrite").parquet(path)
    return read_table(spark, path)


def create_table_if_missing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty table of ``schema`` unless one already exists."""
    if not table_exists(spark, path):
        empty_frame(spark, schema).write.mode("ignore").parquet(path)
    return read_table(spark, path)


def append(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Append ``df`` to the table at ``path``, matching columns by name."""
    if table_exists(df.sparkSession, path):
        target_cols = df.sparkSession.read.parquet(path).columns
        df = df.select(*target_cols)
    writer = df.write.mode("append")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def append_counted(df: DataFrame, path: str, by: str, max_records_per_file: int | None = None) -> dict[str, int]:
    """Append ``df`` to the existing table at ``path``; return its rows per
    value of ``by``, NULL aside.

    The counts are those of the rows written: only that column of the new files
    is read, and the input is read once.  One writer at a time.
    """
    spark = df.sparkSession
    before = data_files(spark, path)
    append(df, path, max_records_per_file)
    new = sorted(data_files(spark, path) - before)
    if not new:
        return {}
    counted = spark.read.schema(T.StructType([df.schema[by]])).parquet(*new).groupBy(by).count()
    return {r[by]: int(r["count"]) for r in counted.collect() if r[by] is not None}  # one row per value


def create_table_from_frame(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Create (replacing) an empty table shaped like ``df``."""
    df.limit(0).write.mode("overwrite").parquet(path)
    return read_table(spark, path)


# --- numbered versions --------------------------------------------------------

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)


def _log_path(root: str) -> str:
    return f"{root}/_versions"


def current_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """(number, data path) of the newest committed version; (0, None) if none."""
    log = _log_path(root)
    if not table_exists(spark, log):
        return 0, None
    row = spark.read.schema(_LOG_SCHEMA).parquet(log).orderBy(F.desc("version")).limit(1).collect()
    if not row:
        return 0, None
    return int(row[0]["version"]), row[0]["path"]


def current(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    _, path = current_version(spark, root)
    if path is None:
        return None
    return read_table(spark, path, schema)


def committed_labels(spark: SparkSession, root: str) -> set[str]:
    """Labels (such as batch names) of every version committed at ``root``."""
    log = _log_path(root)
    if not table_exists(spark, log):
        return set()
    rows = spark.read.schema(_LOG_SCHEMA).parquet(log).select("label").distinct().collect()
    return {r[0] for r in rows if r[0] is not None}


def commit(
    df: DataFrame, root: str, after: int | None = None, label: str | None = None, **write_options
) -> tuple[int, str]:
    """Write ``df`` as the next version of the table at ``root``.

    The data lands in a fresh folder first; the version becomes visible only
    when its one-row entry is appended to the version log, so a crash midway
    leaves the previous version current.  ``after`` is the current version
    number when the caller already knows it (saves reading the log);
    ``label`` records what the version applied (for example a batch name),
    so a restarted run can skip it.  Returns (new version number, data path).
    """
    spark = df.sparkSession
    number = after if after is not None else current_version(spark, root)[0]
    path = f"{root}/v{number + 1:06d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    for k, v in write_options.items():
        writer = writer.option(k, v)
    writer.parquet(path)
    small_frame(spark, [(number + 1, path, label)], _LOG_SCHEMA).write.mode("append").parquet(_log_path(root))
    return number + 1, path
