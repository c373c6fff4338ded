"""Product-mapping text files: decoding, parsing, choosing and editing.

Files arrive as raw byte lines (``map_files``).  A file is decoded with the
first encoding of UTF-8, CP949 and Latin-1 that decodes all of its bytes.
Line feeds are single bytes in all three encodings and never part of a
multi-byte character, so a file decodes exactly when each of its lines
does: validity is checked per line and combined per file with one small
aggregation, never by gathering a whole file in one place.

UTF-8 validity and Latin-1 decoding are built-in expressions.  Spark has no
built-in CP949 decoder without changing session-wide charset settings, so
that one step is a vectorised (Arrow-batched) pandas UDF calling Python's
codec on each line.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planflow.functions.expressions import empty_to_null, trim_ws
from planflow.operators.dimensions import small_side

UTF8_BOM = "\ufeff"


@F.pandas_udf(T.StringType())
def decode_cp949(raw: pd.Series) -> pd.Series:
    """CP949 text of each byte string, null where the bytes are not valid CP949."""

    def one(b):
        if b is None:
            return None
        try:
            return bytes(b).decode("cp949")
        except UnicodeDecodeError:
            return None

    return raw.map(one)


def decode_mapping_files(map_files: DataFrame) -> DataFrame:
    """Decoded text of every mapping file line with the file's encoding."""
    as_utf8 = F.col("raw").cast("string")
    lines = map_files.select(
        "file_id", "line_no", "raw",
        F.is_valid_utf8(as_utf8).alias("_utf8_ok"),
        decode_cp949(F.col("raw")).alias("_cp949"),
    )
    per_file = lines.groupBy("file_id").agg(
        F.bool_and("_utf8_ok").alias("_file_utf8"),
        F.bool_and(F.col("_cp949").isNotNull()).alias("_file_cp949"),
    )
    encoding = (
        F.when(F.col("_file_utf8"), F.lit("utf-8"))
        .when(F.col("_file_cp949"), F.lit("cp949"))
        .otherwise(F.lit("latin-1"))
    )
    files = small_side(per_file.select(F.col("file_id").alias("_f_id"), encoding.alias("encoding")))
    joined = lines.join(files, lines["file_id"] == files["_f_id"], "inner")
    utf8_text = F.when(
        F.col("line_no") == 1, F.regexp_replace(as_utf8, "^" + UTF8_BOM, "")
    ).otherwise(as_utf8)
    text = (
        F.when(F.col("encoding") == "utf-8", utf8_text)
        .when(F.col("encoding") == "cp949", F.col("_cp949"))
        .otherwise(F.decode(F.col("raw"), "ISO-8859-1"))
    )
    return joined.select("file_id", "line_no", "encoding", text.alias("text"))


def parse_mapping_text(decoded: DataFrame) -> DataFrame:
    """Product -> adjusted product pairs by the separator and skip rules.

    Separator: tab if the line has one, else '|', else ','; lines without
    any, with fewer than two parts, a header first part ('FAM6' in any case)
    or a first part of only dashes are skipped.
    """
    return _entries(decoded).select("file_id", "line_no", "product", "product_adj")


def _entries(decoded: DataFrame) -> DataFrame:
    line = trim_ws(F.col("text"))
    rows = decoded.select("file_id", "line_no", "encoding", line.alias("_line")).filter(F.col("_line") != "")
    parts = (
        F.when(F.col("_line").contains("\t"), F.split("_line", "\t"))
        .when(F.col("_line").contains("|"), F.split("_line", r"\|"))
        .when(F.col("_line").contains(","), F.split("_line", ","))
    )
    rows = rows.withColumn("_parts", F.transform(parts, lambda p: trim_ws(p))).filter(
        F.col("_parts").isNotNull() & (F.size("_parts") >= 2)
    )
    first = F.col("_parts")[0]
    rows = rows.filter(~(F.upper(first) == "FAM6") & ~first.rlike("^-*$"))
    return rows.select(
        "file_id", "line_no", "encoding", first.alias("product"), F.col("_parts")[1].alias("product_adj")
    )


def import_mapping_files(spark: SparkSession, folder: str, name_glob: str = "*.txt") -> DataFrame:
    """``file_name``, ``encoding``, ``product``, ``product_adj`` of the mapping files in a folder: a product's first entry each.

    Files are read whole.  Lines end at a line feed, a carriage return or both; as Latin-1, which has a character for every
    byte, a file is cut into lines before its encoding is known.  An empty target stays an empty text.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", name_glob).load(folder)
    lines = F.posexplode(F.split(F.decode("content", "ISO-8859-1"), r"\r\n|\r|\n"))
    raw = files.select(F.col("path").alias("file_id"), lines.alias("at", "line")).select(
        "file_id", (F.col("at") + 1).alias("line_no"), F.encode("line", "ISO-8859-1").alias("raw"))
    first = _entries(decode_mapping_files(raw)).groupBy("file_id", "encoding", "product").agg(
        F.min_by("product_adj", "line_no").alias("product_adj"))
    return first.select(F.element_at(F.split("file_id", "/"), -1).alias("file_name"), "encoding", "product", "product_adj")


def file_mapping(parsed: DataFrame, file_id: int) -> DataFrame:
    """One entry per product of one file: the one on its smallest line."""
    w = Window.partitionBy("product").orderBy("line_no")
    return (
        parsed.filter(F.col("file_id") == F.lit(file_id))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("product", empty_to_null(trim_ws(F.col("product_adj"))).alias("product_adj"))
    )


def mapping_override(prepared_products: DataFrame, sheet_mapping: DataFrame, file_map: DataFrame) -> DataFrame:
    """Each plan's mapping: the file's when it has entries, else the plan's own sheet.

    ``prepared_products`` holds distinct (plan_id, product); ``sheet_mapping``
    one (plan_id, product, product_adj) per plan and product.  Whether the file
    has entries is one bounded check (at most one row read).
    """
    if not file_map.isEmpty():
        m = small_side(file_map.select(F.col("product").alias("_m_product"), "product_adj"))
        joined = prepared_products.join(m, prepared_products["product"] == m["_m_product"], "left")
        return joined.select("plan_id", "product", "product_adj", F.lit("file").alias("source"))
    m = small_side(
        sheet_mapping.select(F.col("plan_id").alias("_m_plan"), F.col("product").alias("_m_product"), "product_adj")
    )
    cond = (prepared_products["plan_id"] == m["_m_plan"]) & prepared_products["product"].eqNullSafe(m["_m_product"])
    joined = prepared_products.join(m, cond, "left")
    return joined.select("plan_id", "product", "product_adj", F.lit("sheet").alias("source"))


def with_saved_mapping(prepared: DataFrame, saved: DataFrame) -> DataFrame:
    """Prepared rows with the adjusted products of a saved list (``product``, ``product_adj``) in place of their plans' own.

    Products the list lacks, or maps to an empty target, have none.  An empty list changes nothing.
    """
    if saved.isEmpty():
        return prepared
    listed = small_side(saved.select("product", empty_to_null(F.col("product_adj")).alias("product_adj")))
    return prepared.drop("product_adj").join(listed, "product", "left").select(prepared.columns)


def edit_mapping(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edit requests in their order and keep the first entry per product, numbered by ``sort_no``.

    ``entries`` (product, product_adj, file_id, line_no) is the list in file and line order; ``edits`` (position, action,
    product, product_adj) are applied by ascending position.  ``add`` appends an entry, to the product itself if it names
    no target; ``delete`` removes the entries that the product has at that moment.  An entry therefore stays if its
    product is not deleted later.  Requests without a product, or with another action, change nothing.
    """
    asked = edits.select(
        "position", "action", empty_to_null(trim_ws(F.col("product"))).alias("product"),
        empty_to_null(trim_ws(F.col("product_adj"))).alias("product_adj"),
    ).where("product is not null")
    stored = entries.select(
        "product", F.coalesce("product_adj", F.lit("")).alias("product_adj"), F.lit(None).cast("long").alias("position"),
        "file_id", "line_no",
    )
    added = asked.where("action = 'add'").select(
        "product", F.coalesce("product_adj", "product").alias("product_adj"), "position",
        F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("int").alias("line_no"),
    )
    deleted = asked.where("action = 'delete'").groupBy("product").agg(F.max("position").alias("deleted_at"))
    order = [F.col("position").asc_nulls_first(), "file_id", "line_no"]
    left = (
        stored.unionByName(added).join(deleted, "product", "left")
        .where("deleted_at is null or position > deleted_at")
        .withColumn("_rn", F.row_number().over(Window.partitionBy("product").orderBy(*order))).where("_rn = 1")
    )
    numbered = F.row_number().over(Window.orderBy(*order))  # one row per product
    return left.select(numbered.cast("int").alias("sort_no"), "product", "product_adj")
