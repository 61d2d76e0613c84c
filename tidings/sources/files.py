"""CSV files: collector exports and the prepared corpus.

Export cells may span lines and hold quotes and commas, so files are read and
written with multi-line parsing and RFC 4180 quoting (a quote inside a cell is
doubled). A multi-line CSV file cannot be split, so many small export files
read in parallel, one task each.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Cells are written and read exactly: no white space trimming on either side.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

#: Export files that a task writes, about: opening a file costs more than the few rows in it.
FILES = 200


def _records(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of whole CSV files, one file in each row, with the cells under their file's own header."""
    csv.field_size_limit(1 << 30)
    for batch in batches:
        carried = [i for i, name in enumerate(batch.schema.names) if name != "value"]
        for at, text in enumerate(batch.column("value").to_pylist()):
            rows = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""), quoting=csv.QUOTE_NOTNULL)
            header = next(rows, [])
            # A blank line is a row with a blank cell where the file has one column, and nothing elsewhere.
            rows = [row for row in rows if row or len(header) == 1]
            place = {name: i for i, name in enumerate(header)}
            cells = [[row[place[name]] if name in place and place[name] < len(row) else None for row in rows]
                     for name in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.string()) for column in cells]
                + [batch.column(i).take(pa.array([at] * len(rows), pa.int64())) for i in carried],
                names=[*columns, *[batch.schema.names[i] for i in carried]])


def _headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = (next(csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")), [])
                   for text in batch.column("value").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(sorted({name for header in headers for name in header}), pa.string())],
                                         names=["name"])


def read_csv_by_header(spark: SparkSession, path: str, columns: list[str] | None = None,
                       with_file_name: bool = True, stream: bool = False, **options: str) -> DataFrame:
    """CSV files as text columns, each read by its own header, as a table or as a stream of arriving files.

    Files may differ in their columns and in their order: a column that a file lacks is null in its rows.
    Blank cells are null, quoted ``""`` is empty. ``columns`` names the wanted columns; without it (not for
    streams) all that occur in some file come back. ``export_file`` is the name of the file, or of the folder
    ``export_file=<name>`` that holds it. Every file is read by one task, as its cells may span lines.
    """
    files = (spark.readStream if stream else spark.read).options(**options).text(path, wholetext=True)
    if columns is None:
        columns = sorted(row.name for row in files.select("value").mapInArrow(_headers, "name string").distinct().collect())
    if with_file_name:
        name = F.regexp_extract("_metadata.file_path", "([^/=]+)(?:/part-[^/]+)?$", 1)
        files = files.withColumn("export_file", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))
    columns = [name for name in columns if name not in files.columns]
    schema = StructType([StructField(name, StringType()) for name in columns]
                        + [field for field in files.schema if field.name != "value"])
    return files.mapInArrow(partial(_records, columns=columns), schema)


def write_export_files(rows: DataFrame, path: str) -> None:
    """One CSV file for each ``export_file``, in a folder ``export_file=<name>``, with the columns that it needs.

    These are ``text`` and all others that hold a value in one of the file's rows, in sorted order. Null and
    empty cells are blank. Rows stay in no particular order.
    """
    names = sorted(name for name in rows.columns if name != "export_file")
    used = rows.groupBy("export_file").agg(F.struct(*[
        (F.lit(name == "text") | (F.count_if(F.col(name) != "") > 0)).alias(name) for name in names]).alias("used"))
    quoted = lambda cell: F.when(cell != "", F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')))
    # Null cells, those of columns that the file doesn't need, are left out of its lines.
    line = lambda value: F.concat_ws(",", *[F.when(F.col("used")[name], F.coalesce(value(name), F.lit(""))) for name in names])
    lines = (rows.join(used, "export_file")
             .select("export_file", F.lit(1).alias("place"), line(lambda name: quoted(F.col(name))).alias("value")))
    heads = used.select("export_file", F.lit(0).alias("place"), line(F.lit).alias("value"))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.select("export_file").distinct().count() // FILES + 1)
    (lines.unionByName(heads).repartition(tasks, "export_file").sortWithinPartitions("export_file", "place")
     .select("export_file", "value").write.partitionBy("export_file").text(path))


def write_exports(rows: DataFrame, path: str, group_col: str, order_col: str,
                  columns: list[str]) -> None:
    """One CSV file with a header per ``group_col`` value, columns in sorted name order.

    Rows of a group are brought to one task (a group is one search page, so
    groups are small) and written in ``order_col`` order.
    """
    ordered = sorted(columns)
    (rows.repartition(group_col).sortWithinPartitions(group_col, order_col)
     .select(group_col, *ordered)
     .write.mode("overwrite").options(**CSV_OPTIONS).partitionBy(group_col).csv(path))


def write_corpus(prepared: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write ``labels, sentence`` with a header and no index column."""
    out = prepared.select("labels", "sentence").write.mode("overwrite")
    if fmt == "csv":
        out.options(**CSV_OPTIONS).csv(path)
    else:
        out.format(fmt).save(path)


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """A labelled corpus CSV (``target, text`` or ``labels, sentence``) by header."""
    return spark.read.options(**CSV_OPTIONS).csv(path)
