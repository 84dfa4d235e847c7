"""A folder of .xlsx workbooks read as one table (first sheet, header row).

Workbooks are zip archives of XML parts. Each file is parsed inside a task
(``binaryFile`` source, then ``mapInPandas``), so files are read in parallel
and only the header names ever reach the driver. Cells come back as text.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.shipping import ship_by_value

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_rows(content: bytes) -> list[list]:
    """Rows of the first sheet as lists of text (None for empty cells)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells = {}
        for c in row.findall("m:c", _NS):
            kind, v = c.get("t"), c.find("m:v", _NS)
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            else:
                value = v.text
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """All .xlsx files of a folder as one table: header columns as text, plus file_name and row_number."""
    return parse_workbooks(spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder))


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Workbooks given as rows of ``path`` and ``content`` as one table.

    Distinct header names are gathered first; every data row is then parsed
    on the executors.
    """
    ship_by_value(__name__)
    files = files.select("path", "content")

    def headers(batches):
        for pdf in batches:
            cells = [(str(x), i) for c in pdf["content"] for i, x in enumerate((sheet_rows(c)[:1] or [[]])[0]) if x is not None]
            yield pd.DataFrame(cells, columns=["name", "pos"])

    # Distinct header names (first column position wins) are all that reach the driver.
    found = (files.mapInPandas(headers, "name string, pos long").groupBy("name").agg(F.min("pos").alias("pos"))
             .orderBy("pos", "name").collect())
    names = [r["name"] for r in found]
    schema = ", ".join(f"`{n}` string" for n in names) + (", " if names else "") + "file_name string, row_number long"

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(content)
                if not rows:
                    continue
                head = rows[0]
                for i, row in enumerate(rows[1:], start=1):
                    rec = {n: None for n in names}
                    for j, h in enumerate(head):
                        if h is not None and j < len(row):
                            rec[str(h)] = row[j]
                    rec["file_name"] = path.rsplit("/", 1)[-1]
                    rec["row_number"] = i
                    out.append(rec)
            yield pd.DataFrame(out, columns=names + ["file_name", "row_number"])

    return files.repartition(F.col("path")).mapInPandas(parse, schema)
