"""Spreadsheet (.xlsx) export and import as Spark jobs.

Spark has no spreadsheet source or sink, so one workbook is built or parsed
inside a task with the standard library (``zipfile`` and ``xml``): values
only, no styling. Export runs ``applyInPandas`` with one workbook per group
(say, per customer and day) and returns a manifest; import reads a folder of
workbooks with the ``binaryFile`` source and parses each file on the
executors. A workbook is one file, so one group must fit one sheet.
"""

from __future__ import annotations

import datetime as dt
import decimal
import io
import math
import re
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_SHEET_ROWS = 1_048_576

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '</Types>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/><Relationship Id="rId2" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
    'Target="styles.xml"/></Relationships>'
)
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_EPOCH = dt.datetime(1899, 12, 30)
# Cell styles by number: 0 plain, 1 date and time, 2 date.
_STYLES = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><styleSheet xmlns="{_MAIN_NS}">'
    '<numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd\\ hh:mm:ss"/>'
    '<numFmt numFmtId="165" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
    '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3"><xf/>'
    '<xf numFmtId="164" applyNumberFormat="1"/><xf numFmtId="165" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
# Control characters that XML forbids.
_FORBIDDEN = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def _column_letter(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def _cell(ref: str, value) -> str:
    if isinstance(value, np.generic):
        value = value.item()
    if value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NaT:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, decimal.Decimal)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, (dt.datetime, pd.Timestamp)):
        serial = (pd.Timestamp(value).to_pydatetime().replace(tzinfo=None) - _EPOCH).total_seconds() / 86400
        return f'<c r="{ref}" s="1"><v>{serial}</v></c>'
    if isinstance(value, dt.date):
        return f'<c r="{ref}" s="2"><v>{(value - _EPOCH.date()).days}</v></c>'
    text = escape(_FORBIDDEN.sub("", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def display_widths(frame: pd.DataFrame, padding: int = 2) -> list[int]:
    """Per column: the longest of the header and the values as text, plus
    ``padding`` (the same rule as ``haulage.operators.reshape.column_widths``)."""
    out = []
    for name in frame.columns:
        values = frame[name].dropna().astype(str)
        longest = int(values.str.len().max()) if len(values) else 0
        out.append(max(len(str(name)), longest) + padding)
    return out


def workbook_bytes(frame: pd.DataFrame, sheet: str = "Sheet1", widths: list[int] | None = None) -> bytes:
    """One workbook holding ``frame`` (header row first) on one sheet, with
    optional column ``widths`` (in characters)."""
    if len(frame) + 1 > MAX_SHEET_ROWS:
        raise ValueError(f"{len(frame)} rows do not fit one sheet")
    rows = ["<row r=\"1\">" + "".join(
        _cell(f"{_column_letter(j)}1", str(c)) for j, c in enumerate(frame.columns)) + "</row>"]
    for i, rec in enumerate(frame.itertuples(index=False, name=None), start=2):
        rows.append(f'<row r="{i}">' + "".join(
            _cell(f"{_column_letter(j)}{i}", v) for j, v in enumerate(rec)) + "</row>")
    cols = ""
    if widths:
        cols = "<cols>" + "".join(
            f'<col min="{j + 1}" max="{j + 1}" width="{w}" customWidth="1"/>' for j, w in enumerate(widths)
        ) + "</cols>"
    sheet_xml = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<worksheet xmlns="{_MAIN_NS}">{cols}<sheetData>' + "".join(rows) + "</sheetData></worksheet>"
    )
    book_xml = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<workbook xmlns="{_MAIN_NS}" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", book_xml)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/styles.xml", _STYLES)
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
    return buf.getvalue()


def _ref_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def read_workbook_bytes(data: bytes, sheet: str | None = None) -> list[list]:
    """Cell values of one sheet (the named one, else the first) as rows of
    text/number/bool; shared and inline strings and sparse cells supported."""
    import xml.etree.ElementTree as ET

    ns = {"m": _MAIN_NS}
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", ns):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_MAIN_NS}}}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = book.findall("m:sheets/m:sheet", ns)
        pos = 0
        if sheet is not None:
            names = [s.get("name") for s in sheets]
            if sheet not in names:
                raise ValueError(f"no sheet named {sheet!r}")
            pos = names.index(sheet)
        candidates = sorted(n for n in z.namelist() if n.startswith("xl/worksheets/sheet"))
        target = f"xl/worksheets/sheet{pos + 1}.xml"
        if target not in candidates:
            target = candidates[pos]
        root = ET.fromstring(z.read(target))
    out: list[list] = []
    for row in root.iter(f"{{{_MAIN_NS}}}row"):
        values: dict[int, object] = {}
        for c in row.findall("m:c", ns):
            kind = c.get("t")
            v = c.find("m:v", ns)
            if kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{_MAIN_NS}}}t"))
            elif v is None:
                continue
            elif kind == "s":
                val = shared[int(v.text)]
            elif kind == "b":
                val = v.text == "1"
            elif kind in ("str", "e"):
                val = v.text
            else:
                val = float(v.text)
                if val.is_integer():
                    val = int(val)
            values[_ref_index(c.get("r"))] = val
        if values:
            width = max(values) + 1
            out.append([values.get(i) for i in range(width)])
        else:
            out.append([])
    return out


def write_workbooks(df: DataFrame, by: Sequence[str], folder: str, name_col: str,
                    order: Sequence[str] = (), sheet: str = "Sheet1", fit_widths: bool = True) -> DataFrame:
    """Write one workbook per group of ``by`` into ``folder`` and return a
    manifest (the group keys, file path, row count).

    ``name_col`` holds each group's file name (constant within a group).
    Files go through ``pyarrow.fs`` so ``folder`` can be any URI the
    executors reach (HDFS, object storage, a shared mount).
    """
    by = list(by)
    data_cols = [c for c in df.columns if c not in (name_col,)]
    key_fields = [df.schema[c] for c in by]
    out_schema = T.StructType(key_fields + [
        T.StructField("path", T.StringType()), T.StructField("rows", T.LongType()),
    ])
    order = list(order)

    def write_group(pdf: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs as pafs

        if order:
            pdf = pdf.sort_values(order, kind="stable", na_position="first")
        name = str(pdf[name_col].iloc[0])
        frame = pdf[data_cols].reset_index(drop=True)
        payload = workbook_bytes(frame, sheet, display_widths(frame) if fit_widths else None)
        filesystem, root = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        path = f"{root.rstrip('/')}/{name}"
        with filesystem.open_output_stream(path) as fh:
            fh.write(payload)
        keys = {c: [pdf[c].iloc[0]] for c in by}
        return pd.DataFrame({**keys, "path": [f"{folder.rstrip('/')}/{name}"], "rows": [len(pdf)]})

    return df.groupBy(*by).applyInPandas(write_group, out_schema)


def read_workbooks(spark, path: str, schema: T.StructType, sheet: str | None = None,
                   header: bool = True) -> DataFrame:
    """A folder (or glob) of workbooks as one table with ``schema``.

    Each file is parsed in the task that reads it; columns are matched by
    position. Values are converted to the schema's types by Spark casts.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    names = [f.name for f in schema.fields]
    raw_schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                              + [T.StructField("_source", T.StringType())])

    def parse(batches):
        for pdf in batches:
            rows = []
            for p, content in zip(pdf["path"], pdf["content"]):
                cells = read_workbook_bytes(bytes(content), sheet)
                for r in cells[1:] if header else cells:
                    if any(v is not None for v in r[len(names):]):
                        raise ValueError(f"{p} has a row with more than the {len(names)} declared columns")
                    vals = [None if v is None else str(v) for v in r[: len(names)]]
                    vals += [None] * (len(names) - len(vals))
                    rows.append(vals + [p])
            yield pd.DataFrame(rows, columns=names + ["_source"])

    parsed = files.mapInPandas(parse, raw_schema)
    return parsed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], "_source")
