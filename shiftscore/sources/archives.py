"""Delivered ZIP archives of CSV exports.

Archives arrive as ZIP files in a folder, or as rows ``(archive,
modified_at, content)`` of a table. Unpacking and
decoding need Python's ``zipfile`` and ``csv`` modules (Spark has no ZIP
reader, and its ``decode`` rejects cp1252), so those two steps run inside
``mapInArrow`` tasks, one Arrow batch of archives or members at a time.
Everything after -- label mapping, key cleaning, merging -- is DataFrame
work. A ZIP cannot be split, so parallelism is per archive and per member.
"""

from __future__ import annotations

import csv
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftscore.functions.text import strip_ws
from shiftscore.sources.storage import empty_files

# Delimiters and text encodings tried in this order; the first pair that
# decodes the whole member and splits its header into several fields wins.
DELIMITERS = (",", ";", "\t")
ENCODINGS = ("utf-8", "utf-8-sig", "cp1252", "latin1")

# The decoders below run in executor Python workers. Pickling this module's
# functions by value ships their code with each task, so executors need
# only pyarrow and the standard library, not an installed copy of this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = "archive string, member string, member_ord int, n_bytes bigint, content binary"
RECORD_SCHEMA = ("archive string, member string, member_ord int, delimiter string, "
                 "encoding string, header array<string>, row_ord bigint, fields array<string>")


def route_dataset(archive: Column | str) -> Column:
    """Dataset of an archive from its lower-cased name; first match wins."""
    name = F.lower(F.col(archive) if isinstance(archive, str) else archive)
    return (F.when(name.contains("oak"), "oak")
            .when(name.contains("coaching"), "coachings")
            .when(name.contains("observasi") | name.contains("observation"), "observations")
            .otherwise("findings"))


def archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP files of a folder (``.zip`` in any case) as rows ``(archive,
    modified_at, content)``; other files are passed over."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").load(folder)
    files = files.select(F.substring_index("path", "/", -1).alias("archive"), F.col("modificationTime").alias("modified_at"), "content")
    empty = [(name, modified, b"") for name, modified in empty_files(spark, folder) if name.lower().endswith(".zip")]
    return files.unionByName(spark.createDataFrame(empty, files.schema)) if empty else files


_MEMBER_ARROW = pa.schema([
    ("archive", pa.string()), ("member", pa.string()), ("member_ord", pa.int32()),
    ("n_bytes", pa.int64()), ("content", pa.binary()), ("fault", pa.string())])

# What ``zipfile`` raises on damaged, encrypted or unsupported content.
_DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError,
           ValueError, RuntimeError)


def _member(archive: str, name: str | None, ordinal: int, data: bytes | None, fault: str | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"archive": [archive], "member": [name], "member_ord": [ordinal],
         "n_bytes": [None if data is None else len(data)], "content": [data], "fault": [fault]}, schema=_MEMBER_ARROW)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the CSV members of each archive, one output batch per member,
    so a task holds at most one archive and one member in memory."""
    for batch in batches:
        names = batch.column("archive")
        blobs = batch.column("content")
        for i in range(batch.num_rows):
            archive, found = names[i].as_py(), False
            try:
                packed = zipfile.ZipFile(io.BytesIO(blobs[i].as_py() or b""))
            except _DAMAGE:
                yield _member(archive, None, 0, None, "bad_archive")
                continue
            for ordinal, info in enumerate(packed.infolist(), start=1):
                if info.is_dir() or not info.filename.lower().endswith(".csv"):
                    continue
                found = True
                try:
                    data, fault = packed.read(info), None
                except _DAMAGE:
                    data, fault = None, "bad_member"
                yield _member(archive, info.filename, ordinal, data, fault)
            if not found:
                yield _member(archive, None, 0, None, "no_csv")


def unpacked_members(archives: DataFrame) -> DataFrame:
    """CSV members (names ending in .csv, any case) of each archive, and its
    faults, so that one damaged file never stops the others.

    ``fault`` is NULL for readable members. ``bad_archive`` (no readable list
    of members) and ``no_csv`` stand for a whole archive, ``bad_member`` for
    one whose bytes can't be unpacked or fail their checksum.
    """
    return archives.select("archive", "content").mapInArrow(_unpack, MEMBER_SCHEMA + ", fault string")


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per readable CSV member of each archive."""
    return unpacked_members(archives).where(F.col("fault").isNull()).drop("fault")


def _read_csv(text: str, delimiter: str):
    """The first record that isn't blank, and a reader of those after it.

    A byte-order mark is set aside while the header is parsed, so that it
    doesn't hide the quote after it. Fields may have any length.
    """
    csv.field_size_limit(sys.maxsize)
    marked = text.startswith("\ufeff")
    reader = csv.reader(io.StringIO(text[marked:], newline=""), delimiter=delimiter)
    header = next(filter(None, reader), None)
    if marked and header:
        header[0] = "\ufeff" + header[0]
    return header, reader


def detect_dialect(data: bytes, delimiters=DELIMITERS, encodings=ENCODINGS):
    """Return ``(delimiter, encoding, text, header)`` or Nones."""
    for delimiter in delimiters:
        for encoding in encodings:
            try:
                text = data.decode(encoding)
            except UnicodeDecodeError:
                continue
            header, _ = _read_csv(text, delimiter)
            if header is not None and len(header) > 1:
                return delimiter, encoding, text, header
    return None, None, None, None


# Data records per output batch of the CSV decoder.
RECORDS_PER_BATCH = 10_000

_RECORD_ARROW = pa.schema([
    ("archive", pa.string()), ("member", pa.string()), ("member_ord", pa.int32()),
    ("delimiter", pa.string()), ("encoding", pa.string()),
    ("header", pa.list_(pa.string())), ("row_ord", pa.int64()),
    ("fields", pa.list_(pa.string()))])


def _parse_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each member and yield its records in bounded output batches."""
    for batch in batches:
        cols = {k: batch.column(k) for k in ("archive", "member", "member_ord", "content",
                                            "delimiter_override", "encoding_override")}
        for i in range(batch.num_rows):
            archive, member = cols["archive"][i].as_py(), cols["member"][i].as_py()
            member_ord = cols["member_ord"][i].as_py()
            forced_delimiter = cols["delimiter_override"][i].as_py()
            forced_encoding = cols["encoding_override"][i].as_py()
            delimiter, encoding, text, header = detect_dialect(
                cols["content"][i].as_py(),
                (forced_delimiter,) if forced_delimiter else DELIMITERS,
                (forced_encoding,) if forced_encoding else ENCODINGS)
            # Row 0 describes the member itself, so members without data
            # rows (or without a usable dialect) are still reported.
            out = {"row_ord": [0], "fields": [None]}
            if text is not None:
                _, reader = _read_csv(text, delimiter)
                row_ord = 0
                for record in reader:
                    if not record:
                        continue
                    row_ord += 1
                    out["row_ord"].append(row_ord)
                    out["fields"].append(record)
                    if len(out["row_ord"]) >= RECORDS_PER_BATCH:
                        yield _records_batch(archive, member, member_ord, delimiter,
                                             encoding, header, out)
                        out = {"row_ord": [], "fields": []}
            if out["row_ord"]:
                yield _records_batch(archive, member, member_ord, delimiter, encoding,
                                     header, out)


def _records_batch(archive, member, member_ord, delimiter, encoding, header, out):
    n = len(out["row_ord"])
    return pa.RecordBatch.from_pydict({
        "archive": [archive] * n, "member": [member] * n, "member_ord": [member_ord] * n,
        "delimiter": [delimiter] * n, "encoding": [encoding] * n, "header": [header] * n,
        "row_ord": out["row_ord"], "fields": out["fields"]}, schema=_RECORD_ARROW)


def member_records(members: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Decoded CSV records of every member, with its detected dialect.

    ``row_ord`` 0 is the member's own row (header only); data records are
    numbered from 1 in file order, blank lines skipped. ``overrides``
    (archive, member, delimiter, encoding; NULL keeps detection) fixes the
    dialect of chosen members; it is one row per overridden member.
    """
    members = members.select("archive", "member", "member_ord", "content")
    if overrides is None:
        members = members.withColumn("delimiter_override", F.lit(None).cast("string")) \
            .withColumn("encoding_override", F.lit(None).cast("string"))
    else:
        members = members.join(
            overrides.select("archive", "member",
                             F.col("delimiter").alias("delimiter_override"),
                             F.col("encoding").alias("encoding_override")),
            ["archive", "member"], "left")
    return members.mapInArrow(_parse_members, RECORD_SCHEMA)


def clean_header_name(raw: Column | str) -> Column:
    """Drop every U+FEFF, then outer white space."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return strip_ws(F.regexp_replace(raw, "\\x{FEFF}", ""))


def dialect_summary(records: DataFrame) -> DataFrame:
    """Per member: delimiter, encoding, header field count and data rows."""
    return records.groupBy("archive", "member").agg(
        F.first(F.when(F.col("row_ord") == 0, F.col("delimiter")), ignorenulls=True).alias("delimiter"),
        F.first(F.when(F.col("row_ord") == 0, F.col("encoding")), ignorenulls=True).alias("encoding"),
        F.coalesce(F.max(F.when(F.col("header").isNotNull(), F.size("header"))),
                   F.lit(0)).cast("int").alias("n_columns"),
        F.count_if(F.col("row_ord") > 0).alias("n_rows"))


def header_fields(records: DataFrame) -> DataFrame:
    """One row per header field of each member with a usable dialect."""
    heads = records.where((F.col("row_ord") == 0) & F.col("header").isNotNull())
    return heads.select("archive", "member", F.posexplode("header").alias("pos", "raw_name")) \
        .select("archive", "member", (F.col("pos") + 1).cast("int").alias("col_ord"),
                "raw_name", clean_header_name("raw_name").alias("name"))
