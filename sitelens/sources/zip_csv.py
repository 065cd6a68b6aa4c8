"""Scan of CSV members inside ZIP archives.

Spark has no ZIP source.  The ``binaryFile`` source lists the archives (paths
and sizes only; their content is not loaded into rows), and tasks open each
archive through Arrow's file systems (local, HDFS, object stores).  A compressed
member can only be unpacked from its start, so one task per member unpacks it
and cuts the text into stretches of whole records, which are read with Arrow's
CSV reader (with Python's ``csv`` reader where records differ in length).  The
text of large members is dealt out to other tasks first, in pieces of equal
size, so a member that holds most of a delivery is parsed in parallel too.
Memory stays bounded.  Only top-level members whose names end in ``.csv`` are
read.  Listing headers reads only each archive's directory and the first line of
each member.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources.arrow_files import open_input_file

BATCH_ROWS = 10_000
# Stretches of text are short, since Spark hands thousands of rows to a task at once.
STRETCH_CHARACTERS = 8_192
STRETCHES = 500
# Members with more text than this are parsed by several tasks, with about so much for each.
TASK_BYTES = 64 << 20
UNPACK_BYTES = 1 << 18


def _top_level_csv(info: zipfile.ZipInfo) -> bool:
    return not info.is_dir() and "/" not in info.filename and info.filename.endswith(".csv")


def _members(path: str, name: str | None = None):
    """(name, text) of the members of an archive, or of the one named."""
    with open_input_file(path) as handle, zipfile.ZipFile(handle) as zf:
        for info in zf.infolist():
            if _top_level_csv(info) and name in (None, info.filename):
                with zf.open(info) as packed, io.BufferedReader(packed, UNPACK_BYTES) as raw:
                    yield info.filename, io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")


def archive_paths(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The ``.zip`` files under the given paths, one row each (content is not read)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(paths).select("path")


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path in pdf["path"]:
            for name, text in _members(path):
                out.append((name, list(next(csv.reader(text), []))))
        yield pd.DataFrame(out, columns=["member_name", "header"])


def member_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The header of every top-level CSV member of the archives: ``(member_name, header)``."""
    return archive_paths(spark, paths).mapInPandas(_headers, "member_name string, header array<string>")


def _member_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path in pdf["path"]:
            with open_input_file(path) as handle, zipfile.ZipFile(handle) as zf:
                sizes: dict[str, int] = {}
                for info in filter(_top_level_csv, zf.infolist()):
                    sizes[info.filename] = sizes.get(info.filename, 0) + info.file_size
                out += [(path, name, size) for name, size in sizes.items()]
        yield pd.DataFrame(out, columns=["path", "name", "bytes"])


# A record as Python's ``csv`` reader takes it: a quotation mark opens a quoted field only where the field starts.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^",\r\n][^,\r\n]*+|)'
_RECORD = re.compile(rf"{_FIELD}(?:,{_FIELD})*+(?:\r\n|\r|\n)")


def _next_record(lines: Iterator[str]) -> str:
    """The text of the next record: a line, with those after it into which a quoted field runs on."""
    read: list[str] = []
    next(csv.reader(read.append(line) or line for line in lines), None)
    return "".join(read)


def _whole_records(text: io.TextIOWrapper) -> Iterator[tuple[str, int]]:
    """The rest of a member in stretches of whole records, each with the number of its records."""
    while chunk := text.read(STRETCH_CHARACTERS) + text.readline():
        if '"' not in chunk:
            ends = chunk.count("\n") + chunk.count("\r") - chunk.count("\r\n")
            yield chunk, ends + (chunk[-1] not in "\r\n")
            continue
        end = count = 0
        while end < len(chunk):
            record = _RECORD.match(chunk, end)
            if record:
                end = record.end()
            else:
                lines = chain(io.StringIO(chunk[end:], newline=""), iter(text.readline, ""))
                chunk = chunk[:end] + _next_record(lines)
                end = len(chunk)
            count += 1
        yield chunk, count


_STRETCH = pa.schema(
    {"name": pa.string(), "header": pa.string(), "first": pa.int64(), "records": pa.int64(), "text": pa.binary(), "part": pa.int32()}
)


def _stretches(part_bytes: int):
    """Reads the text of members in stretches of whole records, with its header and the number of the first record.

    ``part`` numbers pieces of ``part_bytes`` over the text of all members, of which ``before`` bytes precede this one.
    """

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), _STRETCH.types)], schema=_STRETCH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for member in (row for members in batches for row in members.to_pylist()):
            position = member["before"]
            for name, text in _members(member["path"], member["name"]):
                header = _next_record(iter(text.readline, ""))
                first = 1
                for stretch, records in _whole_records(text):
                    content = stretch.encode()
                    out.append((name, header, first, records, content, position // part_bytes))
                    first += records
                    position += len(content)
                    if len(out) >= STRETCHES:
                        yield batch(out)
                        out = []
        if out:
            yield batch(out)

    return run


def _columns(stretches: list[bytes], fields: int, records: int) -> list[pa.Array]:
    """The first ``fields`` columns of consecutive stretches of a member; empty fields are NULL.

    Arrow reads them if all records have equally many fields, Python's ``csv`` reader if not.
    """
    text = b"".join(stretches)
    names = [f"f{i}" for i in range(fields)]
    # Arrow would drop a byte-order mark at the start.
    if fields and not text.startswith(codecs.BOM_UTF8):
        try:
            table = arrow_csv.read_csv(
                pa.BufferReader(text),
                arrow_csv.ReadOptions(use_threads=False, autogenerate_column_names=True, block_size=len(text) + 1),
                arrow_csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
                arrow_csv.ConvertOptions(
                    column_types=dict.fromkeys(names, pa.string()), include_columns=names, include_missing_columns=True,
                    null_values=[""], strings_can_be_null=True, check_utf8=False,
                ),
            )
            if table.num_rows == records:
                return [column.combine_chunks() for column in table.columns]
        except pa.ArrowInvalid:
            pass
    read = [row for part in stretches for row in csv.reader(io.StringIO(part.decode(), newline=""))]
    # A record may have fewer fields than the header, or more.
    return [pa.array([row[i] or None if i < len(row) else None for row in read], pa.string()) for i in range(fields)]


def _rows(columns: Sequence[str], with_line: bool, rename: Callable[[str], str]):
    index = {c: i for i, c in enumerate(columns)}

    def emit(name: str, header: str, first: int, records: int, stretches: list[bytes]) -> pa.RecordBatch:
        found: list[pa.Array | None] = [None] * len(columns)
        heads = next(csv.reader(io.StringIO(header, newline="")), [])
        for head, values in zip(heads, _columns(stretches, len(heads), records)):
            slot = index.get(rename(head))
            if slot is not None:
                found[slot] = values if found[slot] is None else pc.coalesce(values, found[slot])
        arrays = [pa.nulls(records, pa.string()) if values is None else values for values in found]
        arrays.append(pa.repeat(pa.scalar(name, pa.string()), records))
        if with_line:
            arrays.append(pa.array(range(first, first + records), pa.int64()))
        return pa.RecordBatch.from_arrays(arrays, [*columns, "member_name", *(["member_line"] if with_line else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member, start, held, stretches = None, 0, 0, []
        for batch in batches:
            for name, header, first, records, text in zip(*(batch[c].to_pylist() for c in _STRETCH.names[:5])):
                if stretches and (held >= BATCH_ROWS or (name, header) != member or first != start + held):
                    yield emit(*member, start, held, stretches)
                    stretches = []
                if not stretches:
                    member, start, held = (name, header), first, 0
                stretches.append(text)
                held += records
        if stretches:
            yield emit(*member, start, held, stretches)

    return run


def zip_csv_scan(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str] | None = None,
    with_line_numbers: bool = False,
    rename: Callable[[str], str] = str,
) -> DataFrame:
    """Data lines of every top-level ``.csv`` member of the archives, as text, tagged with the member name.

    ``columns`` fixes the output columns; by default they are the union of the distinct member
    headers, in header order (found by a light first pass over header lines only; only the
    distinct headers reach the driver).  Empty fields are NULL; quoted commas, quotes and line
    breaks round-trip exactly.  ``rename`` maps each member's header names to column names
    before they are matched, so members may name the same column differently.
    """
    if columns is None:
        seen: dict[str, None] = {}
        headers = sorted(tuple(r["header"]) for r in member_headers(spark, paths).select("header").distinct().collect())
        for header in headers:
            for c in header:
                seen.setdefault(rename(c), None)
        columns = list(seen)
    columns = list(columns)
    fields = [T.StructField(c, T.StringType()) for c in columns] + [T.StructField("member_name", T.StringType())]
    if with_line_numbers:
        fields.append(T.StructField("member_line", T.LongType()))
    members = archive_paths(spark, paths).mapInPandas(_member_names, "path string, name string, bytes long")
    large = F.col("bytes") > TASK_BYTES
    found = members.agg(F.count_if(~large).alias("small"), F.count_if(large).alias("large"), F.sum(F.when(large, F.col("bytes"))).alias("bytes")).first()

    def stretches(some: DataFrame, count: int) -> DataFrame:
        schema = "name string, header string, first long, records long, text binary, part int"
        return some.select("path", "name", "before").repartition(max(1, count)).mapInArrow(_stretches(TASK_BYTES), schema)

    def parsed(some: DataFrame) -> DataFrame:
        return some.mapInArrow(_rows(columns, with_line_numbers, rename), T.StructType(fields))

    rows = parsed(stretches(members.where(~large).withColumn("before", F.lit(0).cast("long")), found["small"]))
    if not found["large"]:
        return rows
    # Only members above the limit are ordered here, one small row each.
    earlier = Window.orderBy("path", "name").rowsBetween(Window.unboundedPreceding, -1)
    placed = members.where(large).withColumn("before", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)))
    tasks = -(-found["bytes"] // TASK_BYTES)
    return rows.union(parsed(stretches(placed, found["large"]).repartitionById(tasks, "part")))
