"""Table writes on plain Parquet folders partitioned by a day column.

No table format (Delta, Iceberg, Hudi) is assumed, so upserts and replaces are built
from Spark's own writer modes:

* append - ``mode("append")``; a rerun adds the rows again.
* day rewrite - the new rows are staged and a marker beside the table names them before
  any day is touched. Spark deletes a day's folder before it renames the new one into
  place, so a stop may leave a day missing; the next job that changes the table finishes
  the marked rewrite first (see ``finish_rewrite``).
* partition overwrite - ``partitionOverwriteMode=dynamic``: only the partitions that
  appear in the written rows are replaced; every other day's files stay untouched.
* replace - stage the new rows in a sibling folder first, check them, and only then
  overwrite the whole table from the staged copy in one write, under the same marker.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types, failing on NULL required keys.

    A NULL in a required column raises at write time (``raise_error`` is only evaluated
    for the offending row), so a bad batch writes nothing.
    """
    cols: list[Column] = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in required:
            c = F.coalesce(c, F.raise_error(F.lit(f"required column {field.name} is NULL")).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table under its declared schema and column order.

    Passing the schema keeps the partition column a string in its declared position and
    lets an empty table (no partitions yet) be read at all.
    """
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def balanced(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Shuffle rows by the partition column with AQE's ``rebalance``: small days are
    coalesced into one file, a large or skewed day is split across tasks, so a
    partitioned write produces neither thousands of tiny files nor one giant task."""
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


def append(df: DataFrame, path: str, partition_by: str | None) -> int:
    """Append rows, of which there must be some; existing rows stay, so repeated appends repeat rows.

    Returns how many rows went by on their way to the files, without reading them again.
    """
    written = Observation()
    w = balanced(df, partition_by).observe(written, F.count(F.lit(1)).alias("n_rows")).write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return written.get["n_rows"]


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay as they are.

    ``df`` reads staged rows, whose files hold one partition each, so they need no shuffle.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def stage(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Materialize ``df`` in a fresh sibling folder of ``path`` and return that folder.

    The staged copy cuts the lineage to the inputs (the old table may be read by
    ``df``) and survives executor loss, unlike ``localCheckpoint``.
    """
    staged = f"{path.rstrip('/')}__staged-{uuid.uuid4().hex[:12]}"
    w = balanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(staged)
    return staged


def discard_stage(spark: SparkSession, staged_path: str) -> None:
    """Delete a folder made by :func:`stage` in this run, once its rows are written.

    Only paths returned by ``stage`` (marked ``__staged-``) are ever removed. Uses the
    Hadoop FileSystem of the path, so it works on any cluster file system; where the
    JVM is not reachable (a remote client) the folder is left in place.
    """
    if "__staged-" not in staged_path.rsplit("/", 1)[-1]:
        raise ValueError(f"not a staged folder: {staged_path}")
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(staged_path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    except Exception:
        pass


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: T.StructType,
    partition_by: str | None,
) -> int:
    """Replace a table's rows (and schema) with ``df``; returns the new row count.

    The new rows are built and written to a staged copy first, so nothing old is
    dropped before they exist. One write then replaces all partitions, however many the
    old table had. After a stop the next change finishes it. An empty result leaves an
    empty, readable table.
    """
    finish_rewrite(spark, path, partition_by, schema)
    staged_path = stage(df, path, partition_by)
    n = read_table(spark, staged_path, schema).count()
    _mark(spark, path, [(staged_path, None, True)])
    finish_rewrite(spark, path, partition_by, schema)
    discard_stage(spark, staged_path)
    return n


def write_json_snapshot(df: DataFrame, path: str) -> None:
    """Write a JSON Lines snapshot replacing the previous one; NULL fields are kept."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_quarantine(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write rejected rows (with their reason) to a quarantine table, replacing the last."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


# Characters Spark escapes (as %XX) in partition folder names.
_PATH_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^')
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(path: str, column: str, value) -> str:
    """The folder Spark writes partition ``column=value`` of the table at ``path`` to."""
    if value is None:
        text = NULL_PARTITION
    else:
        text = "".join(f"%{ord(c):02X}" if c in _PATH_ESCAPES or ord(c) < 0x20 else c for c in str(value))
    return f"{path.rstrip('/')}/{column}={text}"


def partition_filter(column: str, values) -> Column:
    """Rows whose partition value is one of ``values`` (None selects the NULL partition)."""
    vals = [v for v in values if v is not None]
    cond = F.col(column).isin(vals) if vals else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def rewrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: str, touched, schema: T.StructType) -> None:
    """Make the ``touched`` partitions of the table hold exactly ``df``'s rows.

    Partitions present in ``df`` are replaced by dynamic overwrite; touched partitions
    left without rows are emptied by overwriting their folder with an empty dataset.
    Untouched partitions keep their files.
    """
    present = {r[0] for r in df.select(partition_by).distinct().collect()}
    if present:
        overwrite_partitions(df, path, partition_by)
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != partition_by]))
    for value in set(touched) - present:
        empty.write.mode("overwrite").parquet(partition_folder(path, partition_by, value))


MARKER = "staged string, value string, whole boolean"


def _mark(spark: SparkSession, path: str, pending: list[tuple]) -> None:
    spark.createDataFrame(pending, MARKER).coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}__rewrite")


def rewrite_days(spark: SparkSession, staged_path: str, path: str, partition_by: str, touched, schema: T.StructType) -> None:
    """Make the ``touched`` partitions hold exactly the staged rows, surviving a stop.

    A marker table beside ``path`` first names the staged folder and the partitions; it is
    emptied once all of them are in place.
    """
    _mark(spark, path, [(staged_path, None if v is None else str(v), False) for v in touched])
    finish_rewrite(spark, path, partition_by, schema)


def finish_rewrite(spark: SparkSession, path: str, partition_by: str | None, schema: T.StructType) -> bool:
    """Carry out the rewrite marked for the table at ``path``, if any; True if there was one.

    Every job that reads a table in order to change it calls this first. Repeating a
    rewrite gives the same partitions, so it does not matter where the last one stopped.
    """
    marker = f"{path.rstrip('/')}__rewrite"
    try:
        pending = spark.read.schema(MARKER).parquet(marker).collect()
    except AnalysisException:
        return False
    if not pending:
        return False
    staged = read_table(spark, pending[0]["staged"], schema)
    if pending[0]["whole"]:
        w = staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (w.partitionBy(partition_by) if partition_by else w).parquet(path)
    else:
        rewrite_partitions(spark, staged, path, partition_by, [r["value"] for r in pending], schema)
    _mark(spark, path, [])
    return True
