"""Readers for delimited text, Stata files and spreadsheet workbooks.

Text files are read as strings and cast with ``try_cast`` so that a bad
number becomes NULL instead of failing the job; both an empty field and the
token ``NA`` are missing. Stata files and workbooks are read by a Spark job
that parses one file per task (``binaryFile`` + ``mapInPandas``), so many
files load in parallel and no file passes through the Spark driver.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS

NULL_TOKENS = ("", "NA")
POSITIONAL_TYPES = {"i": T.LongType(), "d": T.DoubleType(), "c": T.StringType(),
                    "D": T.DateType(), "T": T.TimestampNTZType()}


def schema_from_positions(names, codes: str) -> T.StructType:
    """A schema from column names and a positional type string such as ``"iicdd"``."""
    if len(names) != len(codes):
        raise ValueError("one type code per column is required")
    return T.StructType([T.StructField(n, POSITIONAL_TYPES[c], True) for n, c in zip(names, codes)])


def typed_from_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast string columns to a declared schema; null tokens and bad values become NULL."""
    out = []
    for field in schema.fields:
        raw = F.col(field.name)
        text = F.when(~raw.isin(list(NULL_TOKENS)), raw)
        if isinstance(field.dataType, T.StringType):
            out.append(text.alias(field.name))
        else:
            out.append(text.try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_delimited(spark: SparkSession, path, schema: T.StructType, sep: str = ",",
                   header: bool = True, rename=None) -> DataFrame:
    """Header CSV or tab-delimited text typed by ``schema``.

    With a header, columns are matched by name, so extra source columns are
    ignored and a declared column missing from the file is NULL; ``rename`` may turn
    the header's names into the declared ones first. Without a header, columns are
    taken by position.

    Text comes back as it was written, with quotes (doubled inside a quoted field),
    separators, line breaks and blanks. A field may hold a line break, so a file is
    read from its start by one task; deliver large extracts as several files.
    """
    reader = (spark.read.option("sep", sep).option("mode", "PERMISSIVE").option("multiLine", "true")
              .option("lineSep", "\n").option("quote", '"').option("escape", '"'))
    if header:
        raw = reader.option("header", "true").option("inferSchema", "false").csv(path)
        raw = rename(raw) if rename else raw
        present = set(raw.columns)
        raw = raw.select(*[F.col(f"`{f.name}`") if f.name in present
                           else F.lit(None).cast("string").alias(f.name) for f in schema.fields])
    else:
        text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
        raw = reader.option("header", "false").schema(text_schema).csv(path)
    return typed_from_text(raw, schema)


def load_spell_extracts(spark: SparkSession, spells_path: str, demographics_path: str) -> DataFrame:
    """Enrollment spells from comma-separated text, with student flags from tab-separated demographics.

    Both extracts have a header; that of the demographics may be written in any style,
    such as ``Student Key``. Every spell record gives one row. ``ed``, ``el`` and ``swd``
    are NULL where the student is unknown or has no demographic record.
    """
    from ..operators import clean_names, large_join
    from ..plans.absence import student_flags
    spells = read_delimited(spark, spells_path, SCHEMAS["attendance_spells"])
    demographics = read_delimited(spark, demographics_path, SCHEMAS["student_demographics"], sep="\t", rename=clean_names)
    flags = student_flags(demographics.where(F.col("student_key").isNotNull()))
    return large_join(spells, flags, "student_key", "left").select(*spells.columns, "ed", "el", "swd")


def _coerce(frame: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    """Coerce parsed cells to the declared types; unparseable cells become missing."""
    out = pd.DataFrame(index=frame.index)
    for field in schema.fields:
        values = (frame[field.name] if field.name in frame.columns
                  else pd.Series([None] * len(frame), index=frame.index, dtype="object"))
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            num = pd.to_numeric(values, errors="coerce")
            whole = num.where(num.isna() | (num == num.round()))
            out[field.name] = whole.astype("Int64")
        elif isinstance(field.dataType, T.DoubleType):
            out[field.name] = pd.to_numeric(values, errors="coerce").astype("float64")
        else:
            text = values.astype("object")
            out[field.name] = text.where(values.notna(), None).map(
                lambda v: v if v is None or isinstance(v, str) else str(v))
    return out


def _stata_batches(schema: T.StructType):
    def parse(batches):
        for pdf in batches:
            for content in pdf["content"]:
                frame = pd.read_stata(io.BytesIO(bytes(content)), convert_categoricals=False)
                yield _coerce(frame, schema)
    return parse


def read_stata_files(spark: SparkSession, path_glob: str, schema: T.StructType) -> DataFrame:
    """Load many ``.dta`` files into one table, parsed one file per task."""
    files = spark.read.format("binaryFile").load(path_glob).select("content")
    return files.mapInPandas(_stata_batches(schema), schema)


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(_REL_NS)
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def parse_first_sheet(content: bytes) -> list[list]:
    """Cell values of a workbook's first sheet as rows (shared and inline strings, numbers)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            for item in ET.fromstring(book.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in item.iter(f"{{{_NS['m']}}}t")))
        sheet = ET.fromstring(book.read(_first_sheet_path(book)))
        rows = []
        for row in sheet.findall("m:sheetData/m:row", _NS):
            values: dict[int, object] = {}
            for cell in row.findall("m:c", _NS):
                kind = cell.get("t")
                idx = _column_index(cell.get("r"))
                if kind == "inlineStr":
                    values[idx] = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
                    continue
                v = cell.find("m:v", _NS)
                if v is None or v.text is None:
                    continue
                if kind == "s":
                    values[idx] = shared[int(v.text)]
                elif kind in ("str", "e"):
                    values[idx] = v.text
                elif kind == "b":
                    values[idx] = v.text == "1"
                else:
                    values[idx] = float(v.text)
            width = max(values) + 1 if values else 0
            rows.append([values.get(i) for i in range(width)])
        return rows


def _workbook_batches(schema: T.StructType):
    def parse(batches):
        for pdf in batches:
            for content in pdf["content"]:
                rows = parse_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [str(h).strip() if h is not None else "" for h in rows[0]]
                records = [dict(zip(header, r + [None] * (len(header) - len(r)))) for r in rows[1:]]
                frame = pd.DataFrame.from_records(records, columns=header)
                yield _coerce(frame, schema)
    return parse


def read_workbooks(spark: SparkSession, path_glob: str, schema: T.StructType) -> DataFrame:
    """Load the first sheet (header row, then data) of many ``.xlsx`` workbooks into one table."""
    files = spark.read.format("binaryFile").load(path_glob).select("content")
    return files.mapInPandas(_workbook_batches(schema), schema)
