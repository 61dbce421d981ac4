"""Tables whose rows belong to delivered files, each replaceable as a whole.

A delivery writes its rows into a folder of its own, one sub-folder per file,
and then lists its files in a small log.  Readers take every file from its
newest listed delivery, so a file is replaced at the moment the log entry
appears, no other file's data is touched, and a delivery that breaks off is
never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sinks.tables import empty_frame, hadoop_folder, table_exists

FILE = "source_file"
_LOG = T.StructType(
    [T.StructField("number", T.LongType()), T.StructField("delivery", T.StringType()), T.StructField(FILE, T.StringType())]
)

REPORT = T.StructType(
    [T.StructField(FILE, T.StringType()), T.StructField("lines", T.LongType()), T.StructField("bad_lines", T.LongType()),
     T.StructField("status", T.StringType()), T.StructField("rows_loaded", T.LongType())]
)


class DeliveredFiles:
    """The table at ``root`` with ``schema``, which holds ``source_file``
    (never null or empty)."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def files(self) -> DataFrame:
        """The newest delivery of every file: ``source_file``, ``delivery``."""
        if not table_exists(self.spark, f"{self.root}/log"):
            return empty_frame(self.spark, _LOG).select(FILE, "delivery")
        log = self.spark.read.schema(_LOG).parquet(f"{self.root}/log")
        return log.groupBy(FILE).agg(F.max_by("delivery", "number").alias("delivery"))

    def file_names(self) -> set[str]:
        return {r[0] for r in self.files().select(FILE).collect()}  # one row per file

    def read(self) -> DataFrame:
        """All rows of every file's newest delivery."""
        files = self.files()
        current = [r[0] for r in files.select("delivery").distinct().collect()]  # one row per delivery
        if not current:
            return empty_frame(self.spark, self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("delivery", T.StringType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/data")
        listed = rows.filter(F.col("delivery").isin(current)).join(files, [FILE, "delivery"], "left_semi")
        return listed.select(*self.schema.names)

    def deliver(self, rows: DataFrame, names: Sequence[str] = (), bad: Column | None = None) -> DataFrame:
        """Store ``rows`` (the table's columns) as the new content of the files
        they name, in one parallel write.

        A file with a row for which ``bad`` holds is rejected: it stays as it
        was.  ``names`` adds files that may have come without rows.  Returns
        one row per file: ``source_file``, ``lines``, ``bad_lines``, ``status``
        (loaded or rejected) and ``rows_loaded``.
        """
        delivery = uuid.uuid4().hex
        path = f"{self.root}/data/delivery={delivery}"
        marked = rows.select(*self.schema.names, F.coalesce(F.lit(False) if bad is None else bad, F.lit(False)).alias("_bad"))
        marked.write.partitionBy(FILE).parquet(path)
        stored = self.spark.read.schema(f"_bad boolean, {FILE} string").parquet(path)
        counted = stored.groupBy(FILE).agg(F.count(F.lit(1)).alias("lines"), F.count_if("_bad").alias("bad_lines"))
        if names:
            named = self.spark.createDataFrame([(n,) for n in dict.fromkeys(names)], f"{FILE} string")
            counted = counted.join(named, FILE, "full").na.fill(0, ["lines", "bad_lines"])
        good = F.col("bad_lines") == 0
        report_path = f"{self.root}/reports/{delivery}"
        counted.select(
            FILE, "lines", "bad_lines", F.when(good, "loaded").otherwise("rejected").alias("status"),
            F.when(good, F.col("lines")).otherwise(F.lit(0).cast("long")).alias("rows_loaded"),
        ).write.parquet(report_path)
        report = self.spark.read.parquet(report_path)

        log = f"{self.root}/log"
        last = self.spark.read.schema(_LOG).parquet(log).agg(F.max("number")).first()[0] if table_exists(self.spark, log) else None
        accepted = report.filter("status = 'loaded'")
        accepted.select(F.lit((last or 0) + 1).cast("long").alias("number"), F.lit(delivery).alias("delivery"), FILE).coalesce(1).write.mode(
            "append"
        ).parquet(log)
        rejected = {r[0] for r in report.filter("status = 'rejected'").select(FILE).collect()}  # one row per file
        if rejected:  # what this delivery wrote of them is of no use
            folder, store = hadoop_folder(self.spark, path)
            for entry in store.listStatus(folder):
                if unquote(entry.getPath().getName()).removeprefix(f"{FILE}=") in rejected:
                    store.delete(entry.getPath(), True)
        return report
