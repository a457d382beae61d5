"""Archive files: JSON backups, legacy dumps, keyed-line captures and raw captures.

Every reader takes a files DataFrame ``(path, content)``: ``read_archive_files``
builds one from a folder tree (any Hadoop file system), and a stored table of
files works just as well. Paths are relative to the archive root.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from json import JSONDecoder

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import (compact_json, parse_document, payload_items, string_at,
                                 with_repeated_keys)

BACKUP_PREFIX = "archive/"
CAPTURE_PREFIX = "capture/"
KEYED_LINES_SUFFIX = ".data"
# A legacy block: key (no ':'), ':', optional blanks, then '[' up to the first
# ']' that is followed by the end or by anything but ','.
LEGACY_BLOCK = r"([^:]*):\s*(\[.*?\])(?!,)"
LINE_BREAK = r"\r\n|\r|\n"
BLANKS = re.compile(r"[ \t\r\n]*")
#: Text of the elements that are passed on at a time.
ELEMENT_CHARS = 4_000_000


def read_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, modified, content) of every file below ``root``, one row per file."""
    base = root.rstrip("/")
    raw = (spark.read.option("recursiveFileLookup", True)
           .text(base, wholetext=True).select("value", "_metadata.file_path", "_metadata.file_modification_time"))
    marker = base.split("://", 1)[-1]
    rel = F.substring_index(F.col("file_path"), marker + "/", -1)
    return raw.select(rel.alias("path"), F.col("file_modification_time").alias("modified"),
                      F.col("value").alias("content"))


def _file_name(path):
    return F.regexp_extract(path, r"[^/]*$", 0)


def is_backup_file(path) -> F.Column:
    return F.col(path).startswith(BACKUP_PREFIX) & F.col(path).endswith(".json")


def is_legacy_file(path) -> F.Column:
    return _file_name(F.col(path)).startswith("part-") & ~F.col(path).endswith(".json")


def _refuse(name: str) -> None:
    raise ValueError(name)


#: Strict JSON; numbers stay text, as only their form matters.
READER = JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)
#: A JSON string, kept as it is, or white space between the tokens.
STRING_OR_BLANKS = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\r\n]+')


def compact(text: str) -> str:
    return STRING_OR_BLANKS.sub(lambda m: m[1] or "", text)


def _skip(text: str, at: int) -> int:
    return BLANKS.match(text, at).end()


def _members(text: str, at: int, close: str, member: Callable[[int], int]) -> int:
    """Pass the start of each comma-separated member to ``member``, which returns its end,
    up to the closing bracket; returns the end of that."""
    at = _skip(text, at)
    while text[at:at + 1] != close:
        at = _skip(text, member(at))
        if text[at:at + 1] == ",":
            at = _skip(text, at + 1)
            if text[at:at + 1] == close:
                raise ValueError("no member after a comma")
        elif text[at:at + 1] != close:
            raise ValueError("no comma")
    return at + 1


def array_elements(text: str | None) -> list[str] | None:
    """The texts of the objects in a JSON array; None if the text is anything else."""
    found = []

    def element(at: int) -> int:
        value, end = READER.raw_decode(text, at)
        if not isinstance(value, dict):
            raise ValueError("not an object")
        found.append(text[at:end])
        return end

    try:
        at = _skip(text or "", 0)
        whole = (text or "")[at:at + 1] == "["
        return found if whole and _skip(text, _members(text, at + 1, "]", element)) == len(text) else None
    except (ValueError, RecursionError):
        return None


def object_entries(text: str) -> list[tuple[str, str]]:
    """Names and compact value texts of a JSON object, repeated names included."""
    found = []

    def entry(at: int) -> int:
        name, at = READER.raw_decode(text, at)
        start = _skip(text, _skip(text, at) + 1)
        end = READER.raw_decode(text, start)[1]
        found.append((name.encode("utf-8", "replace").decode(), compact(text[start:end])))
        return end

    _members(text, 1, "}", entry)
    return found


def in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ELEMENT_CHARS characters of their last text column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 50 + max((len(x) for x in row if isinstance(x, str)), default=0)
        if size >= ELEMENT_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def backup_elements(files: DataFrame, *carry: str) -> DataFrame:
    """(path, idx, element) of each backup file, and text columns of ``files`` to ``carry``.

    A file that does not parse gives one row without idx; its element is the whole content.
    """

    def numbered(content: str | None) -> Iterable[tuple[int | None, str | None]]:
        found = array_elements(content)
        return [(None, content)] if found is None else enumerate(found)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((path.as_py(), i, e, *(m.as_py() for m in more)) for batch in batches
                for path, content, *more in zip(*batch.columns) for i, e in numbered(content.as_py()))
        yield from in_batches(rows, ["path", "idx", "element", *carry],
                              [pa.string(), pa.int32(), pa.string(), *[pa.string()] * len(carry)])

    return files.where(is_backup_file("path")).select("path", "content", *carry).mapInArrow(
        split, "path string, idx int, element string" + "".join(f", {c} string" for c in carry))


def restore_archive(files: DataFrame) -> DataFrame:
    """(path, idx, key, value, parsed) from JSON backup files.

    A file parses when its content is one JSON array of objects; it then gives
    one row per (element, entry) with the entry value as compact JSON. A file
    that does not parse gives one row with parsed = false. Entries pass as text,
    so neither a large one nor one with repeated names is lost.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((path, i, name, value, i is not None) for batch in batches
                for path, i, element in zip(*(c.to_pylist() for c in batch.columns))
                for name, value in (object_entries(element) if i is not None else [(None, None)]))
        yield from in_batches(rows, ["path", "idx", "key", "value", "parsed"],
                              [pa.string(), pa.int32(), pa.string(), pa.string(), pa.bool_()])

    return backup_elements(files).mapInArrow(
        split, "path string, idx int, key string, value string, parsed boolean")


def archived_messages(files: DataFrame) -> DataFrame:
    """(key, value) messages restored from the backup files that parse."""
    return restore_archive(files).where("parsed").select("key", "value")


def legacy_blocks(content: str) -> F.Column:
    """The (key, value) blocks of a legacy dump, as an array."""
    text = F.regexp_replace(content, r"[\r\n]", "")
    pattern = F.lit(LEGACY_BLOCK)
    blocks = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(1)).alias("key"),
                          F.regexp_extract_all(text, pattern, F.lit(2)).alias("value"))
    return F.transform(blocks, lambda b: F.struct(
        F.regexp_replace(b["key"], r"^\s+|\s+$", "").alias("key"),
        F.regexp_replace(b["value"], r"\s", "").alias("value")))


def repair_legacy_archive(files: DataFrame) -> DataFrame:
    """(path, idx, key, value, valid) from legacy ``key: [ ... ]`` dumps.

    Files named ``part-*`` (not ``.json``); line breaks are removed first, the
    key is trimmed and all white space is removed from the payload.
    """
    legacy = with_repeated_keys(files).where(is_legacy_file("path"))
    out = legacy.select("path", F.posexplode(legacy_blocks("content")).alias("idx", "_b")).select(
        "path", F.col("idx").cast("int").alias("idx"), "_b.key", "_b.value")
    return out.withColumn("valid", parse_document(F.col("value")).isNotNull())


def read_keyed_lines(files: DataFrame) -> DataFrame:
    """(path, line_no, key, value) from ``key;json`` capture files (``.data``).

    Lines split at line breaks; empty lines and lines without ';' are skipped;
    the value is everything after the first ';', unchanged.
    """
    lines = (files.where(F.col("path").endswith(KEYED_LINES_SUFFIX))
             .select("path", F.posexplode(F.split("content", LINE_BREAK, -1)).alias("_i", "line")))
    return (lines.where(F.col("line").contains(";"))
            .select("path", (F.col("_i") + 1).cast("int").alias("line_no"),
                    F.regexp_extract("line", r"(?s)^([^;]*);", 1).alias("key"),
                    F.regexp_extract("line", r"(?s)^[^;]*;(.*)$", 1).alias("value")))


def read_json_documents(files: DataFrame, type_name: str = "Accelerometer") -> DataFrame:
    """(path, pos, reading) of one sensor type from captured payload files.

    Each ``capture/`` file is one payload; garbage files give nothing.
    """
    docs = with_repeated_keys(files).where(F.col("path").startswith(CAPTURE_PREFIX)).select(
        "path", parse_document(F.col("content")).alias("_doc"))
    r = docs.select("path", F.posexplode(payload_items(F.col("_doc"))).alias("pos", "_r"))
    return (r.where(string_at("_r", "$.type") == F.lit(type_name))
            .select("path", F.col("pos").cast("int").alias("pos"),
                    compact_json(F.col("_r")).alias("reading")))


def read_json_inferred(spark: SparkSession, path: str, type_name: str = "Accelerometer") -> DataFrame:
    """Readings of one type from a folder of JSON documents with an inferred schema.

    Each file is one document (object or array); unreadable files land in the
    corrupt-record column and are dropped, as is everything without ``type``.
    """
    df = (spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
          .option("recursiveFileLookup", True).json(path))
    if "type" not in df.columns:
        return df.limit(0)
    keep = [c for c in df.columns if c != "_corrupt_record"]
    return df.where(F.col("type") == F.lit(type_name)).select(*keep)


def inferred_members(documents: DataFrame, type_name: str = "Gyro") -> DataFrame:
    """(path, pos, field, field_type, value) of the readings of one type in captured documents
    (path, content), under one schema inferred from the readings of all types.

    A document is a reading or an array of them; anything else gives none. A field is
    'bigint', 'double', 'boolean', 'string', 'object' or 'array' if all its values are, and
    'string' if they are mixed. Members that are null are left out.
    """
    docs = with_repeated_keys(documents).select("path", parse_document(F.col("content")).alias("_doc"))
    readings = docs.select("path", F.posexplode(payload_items(F.col("_doc"))).alias("pos", "_r"))
    members = readings.select(
        "path", "pos", string_at("_r", "$.type").alias("_type"),
        F.explode(F.try_variant_get("_r", "$", "map<string,variant>")).alias("field", "_v"))
    found = F.schema_of_variant("_v")
    kind = (F.when(found == "BIGINT", "bigint").when(found.rlike("^(DOUBLE|DECIMAL)"), "double")
            .when(found == "BOOLEAN", "boolean").when(found.startswith("OBJECT"), "object")
            .when(found.startswith("ARRAY"), "array").when(found != "VOID", "string"))
    members = members.withColumn("_kind", kind).where("_kind IS NOT NULL")
    numbers = F.bool_and(F.col("_kind").isin("bigint", "double"))
    schema = members.groupBy("field").agg(
        F.when(F.min("_kind") == F.max("_kind"), F.min("_kind")).when(numbers, "double")
        .otherwise("string").alias("field_type"))
    return members.where(F.col("_type") == type_name).join(schema, "field").select(
        "path", F.col("pos").cast("int").alias("pos"), "field", "field_type",
        compact_json(F.col("_v")).alias("value"))
