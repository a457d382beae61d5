"""Writing stored tables anew without one phone.

Every row is decided by itself, so a table of any size is read and written once, without
a shuffle. Rows that name the phone go; a file of messages stays with those of other phones.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..sources import archives as A


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, StringType)]


def _names(phone: str, *texts: str | Column) -> Column:
    """Whether any of the texts contains the id as written; NULL text does not."""
    return F.greatest(F.lit(False), *[F.contains(F.col(t) if isinstance(t, str) else t, F.lit(phone)) for t in texts])


def lines_without(lines: list[str], phone: str) -> list[str]:
    """The lines that hold no part of the id, even where it runs on over line breaks."""
    while phone in (text := "".join(lines)):
        starts = list(accumulate(map(len, lines), initial=0))
        touched, at = set(), text.find(phone)
        while at >= 0:
            touched.update(range(bisect_right(starts, at) - 1, bisect_left(starts, at + len(phone))))
            at = text.find(phone, at + 1)
        lines = [line for i, line in enumerate(lines) if i not in touched]
    return lines


def backup_without(content: str, phone: str) -> str:
    """A JSON backup with the messages whose key and value lack the id; of one that does
    not parse, the lines without it."""
    elements = A.array_elements(content)
    if elements is None:
        return "\n".join(lines_without(re.split(A.LINE_BREAK, content), phone))
    kept = [[f"{json.dumps(key, ensure_ascii=False)} : {value}" for key, value in A.object_entries(element)
             if phone not in key and phone not in value] for element in elements]
    return "[" + ",\n".join("{" + ",".join(entries) + "}" for entries in kept if entries) + "]"


def keyed_lines_without(content: str, phone: str) -> str:
    """``key;json`` lines without the id."""
    lines = [line for line in re.split(A.LINE_BREAK, content) if ";" in line]
    return "\n".join(lines_without(lines, phone))


def _legacy_without(phone: str) -> Column:
    """A legacy dump with the blocks whose key and value lack the id, one a line."""
    kept = F.filter(A.legacy_blocks("content"), lambda b: ~_names(phone, b["key"], b["value"]))
    # The blank keeps a key that starts with a comma apart from the payload before it.
    return F.array_join(F.transform(kept, lambda b: F.concat(b["key"], F.lit(": "), b["value"])), " \n")


def _files_without(files: DataFrame, phone: str, hit: str) -> DataFrame:
    """Files with other phones' messages only, where ``hit``; files of no known kind are
    emptied. The id also goes from paths and other texts about the file."""
    def rewritten(rewrite, applies: Column) -> Column:
        run = F.udf(lambda text: None if text is None else rewrite(text, phone), "string", useArrow=True)
        return run(F.when(F.col(hit) & applies, F.col("content")))

    backup, lines = A.is_backup_file("path"), F.col("path").endswith(A.KEYED_LINES_SUFFIX)
    content = (F.when(~F.col(hit) | F.col("content").isNull(), F.col("content"))
               .when(backup, rewritten(backup_without, backup))
               .when(lines, rewritten(keyed_lines_without, lines))
               .when(A.is_legacy_file("path"), _legacy_without(phone)).otherwise(""))
    return files.withColumns({"content": content} | {
        c: F.replace(F.col(c), F.lit(phone), F.lit("erased")) for c in _text_columns(files) if c != "content"})


def erase_phone(table: DataFrame, phone: str, target: str, of_files: bool = False) -> tuple[int, int]:
    """Write ``table`` to ``target`` without a phone; the numbers of rows read and of rows
    that named it in any text column.

    With ``of_files`` the rows are files (path, content) of messages: all stay, without the
    phone's messages, and line breaks inside an id are ignored.
    """
    if not phone:
        raise ValueError("no phone to erase")
    texts: list[str | Column] = list(_text_columns(table))
    if of_files:
        texts.append(F.regexp_replace("content", r"[\r\n]", ""))
    seen = Observation()
    marked = table.withColumn("_named", _names(phone, *texts)).observe(
        seen, F.count(F.lit(1)).alias("read"), F.count_if("_named").alias("hit"))
    kept = _files_without(marked, phone, "_named") if of_files else marked.where("NOT _named")
    kept.drop("_named").write.parquet(target)
    return seen.get["read"], seen.get["hit"]
