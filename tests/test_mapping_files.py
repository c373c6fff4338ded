"""Mapping text decoding, parsing, editing and saving against hand-written results."""

import pytest

from planflow.operators import mapping_files
from planflow.sources.tables import MAP_FILES_SCHEMA, PlanTables
from helpers import data_dir

# Made-up mapping files: one per encoding, with header, dash, blank and junk lines.
FILES = {
    1: ["\ufeffFAM6\tFAM6_ADJ", "------\t-------", "AB01\tAB01X", "", "  CD02 \t CD02 ", "EF03\t", "noseparator"],
    2: ["fam6|fam6_adj", "GH04|GH04|extra", "|empty-first", "한글05|IJ05", "KL06|KL06 # 비고"],
    3: ["FAM6,FAM6_ADJ\r", "MN07,MN07A\r", "OP08 , OP08\r", "---,---\r", "\r"],
    4: ["QR09|café", "ST10|naïve", "FAM6|X"],
}
ENCODINGS = {1: "utf-8", 2: "cp949", 3: "utf-8", 4: "latin-1"}


def _rows():
    rows = []
    for fid, lines in FILES.items():
        enc = ENCODINGS[fid]
        for i, text in enumerate(lines, start=1):
            rows.append((fid, i, bytearray(text.encode(enc))))
    return rows


# What the files above hold, written out by hand: (file, line, product, target).
PAIRS = [
    (1, 3, "AB01", "AB01X"), (1, 5, "CD02", "CD02"),  # line 6 has no separator once trimmed
    (2, 2, "GH04", "GH04"), (2, 4, "한글05", "IJ05"), (2, 5, "KL06", "KL06 # 비고"),
    (3, 2, "MN07", "MN07A"), (3, 3, "OP08", "OP08"),
    (4, 1, "QR09", "café"), (4, 2, "ST10", "naïve"),
]


def test_decode_and_parse_made_up_files(spark):
    decoded = mapping_files.decode_mapping_files(spark.createDataFrame(_rows(), MAP_FILES_SCHEMA))
    got = {(r.file_id, r.line_no): (r.encoding, r.text) for r in decoded.collect()}
    for file_id, lines in FILES.items():
        for line_no, text in enumerate(lines, start=1):
            assert got[(file_id, line_no)] == (ENCODINGS[file_id], text.removeprefix("\ufeff"))
    assert sorted(tuple(r) for r in mapping_files.parse_mapping_text(decoded).collect()) == PAIRS


def test_table_files_have_three_encodings(spark):
    decoded = mapping_files.decode_mapping_files(PlanTables(spark, data_dir("sf0.01")).map_files)
    assert {r.encoding for r in decoded.select("encoding").distinct().collect()} == {"utf-8", "cp949", "latin-1"}


def test_edits_apply_in_their_order(spark):
    entries = spark.createDataFrame(
        [("A", "A1", 1, 1), ("B", "B1", 1, 2), ("A", "A2", 2, 1), ("D", None, 2, 2)],
        "product string, product_adj string, file_id long, line_no int")
    edits = spark.createDataFrame(
        [(9, "add", "B", "B9"), (3, "delete", " B ", None), (4, "add", "C", " "), (5, "add", " ", "x"), (6, "add", "A", "A7"),
         (7, "add", "E", "E1"), (8, "delete", "E", "other"), (10, "rename", "D", "D1")],
        "position long, action string, product string, product_adj string")
    out = mapping_files.edit_mapping(entries, edits).collect()
    assert sorted(tuple(r) for r in out) == [(1, "A", "A1"), (2, "D", ""), (3, "C", "C"), (4, "B", "B9")]


@pytest.mark.parametrize("file_id,source", [(1, "file"), (999, "sheet")])
def test_mapping_override_source(spark, file_id, source):
    from planflow.plans import jobs

    df = jobs.mapping_override(spark, data_dir("sf0.001"), file_id=file_id)
    assert {r.source for r in df.collect()} == {source}
