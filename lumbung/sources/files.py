"""Landed files: lines, manifests, landing bytes into a folder, quoted CSV and delimited output.

A landed file arrives as one row ``(path, content)`` holding its bytes.  Line
splitting and record counting run as JVM expressions over that row; landing
the bytes as real files is the one place Python writes from tasks (from the
Arrow buffers), because Spark has no writer for raw bytes.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_SCHEMA = "id BIGINT, text STRING"


def _text(content: Column) -> Column:
    # A binary-to-string cast never fails; invalid UTF-8 stays as it is.
    return content.cast("string")


def _lf_pieces(content: Column) -> Column:
    return F.split(_text(content), "\n", -1)


def lines_of(content: Column) -> Column:
    """Lines of a file's bytes: split on LF, with no final empty line."""
    pieces = _lf_pieces(content)
    return F.when(F.element_at(pieces, -1) == F.lit(""), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def binary_lines(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per line of every file: ``path``, ``line_no`` (from 1) and ``line``."""
    return files.select(
        "path", F.posexplode(lines_of(F.col(content_col))).alias("line_no", "line")
    ).withColumn("line_no", (F.col("line_no") + 1).cast("int"))


def line_count(content: Column) -> Column:
    """Lines ended by LF, plus one for non-empty text after the last LF."""
    pieces = _lf_pieces(content)
    return (F.size(pieces) - 1 + F.when(F.element_at(pieces, -1) != F.lit(""), 1).otherwise(0)).cast("bigint")


def csv_record_count(content: Column, header: bool = True) -> Column:
    """Records of an RFC 4180 file: LFs outside quotes end records (header excluded).

    A line break is inside a quoted field exactly when an odd number of
    quote characters precede it (a doubled quote adds two).  The parity is
    carried across the LF-separated pieces with one ``aggregate`` per file.
    """
    pieces = _lf_pieces(content)
    body = F.slice(pieces, 1, F.size(pieces) - 1)  # pieces followed by an LF

    def quotes(s: Column) -> Column:
        return F.length(s) - F.length(F.regexp_replace(s, '"', ""))

    state = F.aggregate(
        body,
        F.struct(F.lit(0).alias("odd"), F.lit(0).cast("bigint").alias("ends")),
        lambda acc, piece: F.struct(
            ((acc["odd"] + quotes(piece)) % 2).alias("odd"),
            (acc["ends"] + F.when(((acc["odd"] + quotes(piece)) % 2) == 0, 1).otherwise(0)).alias("ends"),
        ),
    )
    last = F.element_at(pieces, -1)
    total = state["ends"] + F.when((last != F.lit("")) & (last != F.lit("\r")), 1).otherwise(0)
    return (F.greatest(total - F.lit(1 if header else 0), F.lit(0))).cast("bigint")


def file_manifest(files: DataFrame, csv_marker: str = "/dataset/") -> DataFrame:
    """One row per landed file: path, byte size and record count.

    Paths containing ``csv_marker`` are counted as CSV records after the
    header; other files as lines.
    """
    content = F.col("content")
    return files.select(
        "path",
        F.octet_length(content).cast("bigint").alias("size_bytes"),
        F.when(F.col("path").contains(csv_marker), csv_record_count(content)).otherwise(line_count(content)).alias(
            "records"
        ),
    )


def filesystem_for(target: str):
    """A pyarrow file system and path for a local path or a URI (file, hdfs, s3 and others)."""
    from pyarrow import fs

    if target.startswith("file:"):
        target = "/" + target[len("file:") :].lstrip("/")
    if "://" in target:
        return fs.FileSystem.from_uri(target)
    return fs.LocalFileSystem(), target


def land_files(files: DataFrame, target: str, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Write each row's bytes unchanged to ``target`` + its path; return what was written.

    Runs in the tasks that hold the rows, writing straight from the Arrow
    buffers (no per-file copy into Python objects).  Each file is written
    under a hidden temporary name and then renamed, so a retried task
    overwrites cleanly and readers never see half a file.  The result is
    lazy: an action on it performs the writes.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = filesystem_for(target)
        for batch in batches:
            paths, contents = batch.column(0), batch.column(1)
            landed, sizes = [], []
            for i in range(batch.num_rows):
                rel = paths[i].as_py()
                data = contents[i].as_buffer()
                dest = posixpath.join(root.rstrip("/"), rel.lstrip("/"))
                folder, name = posixpath.split(dest)
                filesystem.create_dir(folder, recursive=True)
                tmp = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
                with filesystem.open_output_stream(tmp) as out:
                    if data is not None:
                        out.write(data)
                filesystem.move(tmp, dest)
                landed.append(dest)
                sizes.append(0 if data is None else data.size)
            yield pa.RecordBatch.from_arrays(
                [paths, pa.array(landed, pa.string()), pa.array(sizes, pa.int64())],
                names=["path", "landed", "size_bytes"],
            )

    return files.select(path_col, content_col).mapInArrow(write, "path string, landed string, size_bytes bigint")


def read_quoted_csv(
    spark: SparkSession, folder: str, schema: str = CSV_SCHEMA, glob: str = "*.csv", multi_line: bool = True
) -> DataFrame:
    """Read every CSV file below ``folder`` with a header and RFC 4180 quoting.

    ``multi_line`` lets quoted fields hold line breaks; each file is then read
    by one task (files in parallel).  Without it Spark splits large files
    across tasks, which is only right when no quoted field spans lines.  An empty unquoted field is null and an
    empty quoted field (``""``) is the empty string: the null marker is set
    to a NUL character, which does not occur in text.  A field that does not
    fit its declared type becomes null on its own; the row is kept.
    ``file_path`` names the source file.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .csv(
            folder,
            schema=schema,
            header=True,
            multiLine=multi_line,
            escape='"',
            mode="PERMISSIVE",
            nullValue="\u0000",
            emptyValue="",
        )
        .withColumn("file_path", F.col("_metadata.file_path"))
    )


def percent_decoded(text: Column) -> Column:
    """``text`` with its percent codes resolved; a plus sign stays one."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def relative_path(file_path: Column, root_name: str) -> Column:
    """The path after the folder named ``root_name``, from a file URI."""
    return percent_decoded(F.regexp_extract(file_path, "/" + root_name.replace(".", "\\.") + "(/.*)$", 1))


def visible_path(path: Column) -> Column:
    """``path`` with percent codes for what makes Spark overlook a file: names that begin with ``_`` or ``.``.

    :func:`percent_decoded` gives the path back.
    """
    coded = F.replace(path, F.lit("%"), F.lit("%25"))
    return F.regexp_replace(F.regexp_replace(coded, "(^|/)_", "$1%5F"), r"(^|/)\.", "$1%2E")


def write_tab_lines(df: DataFrame, cols: Sequence[str], path: str) -> None:
    """Write rows as ``a<TAB>b`` text lines (no quoting) into part files under ``path``."""
    df.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


# Nulls are written as \\N and empty texts as "", a quote inside a text is doubled.
EXACT_VALUES = {"nullValue": "\\N", "emptyValue": "", "escape": '"', "quoteAll": "true"}


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write delimited part files that read back to the same rows.

    Leading and trailing spaces are kept (Spark's CSV writer trims them by
    default), and the write fails if ``path`` already exists.
    """
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("header", "false")
        .options(**EXACT_VALUES)
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read part files written by :func:`write_delimited`."""
    reader = spark.read.schema(schema).options(**EXACT_VALUES).option("sep", sep).option("header", "false")
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    return reader.option("multiLine", "true").option("lineSep", "\n").csv(path)
