"""Decoding raw API page responses into order documents.

A successful response body is ``{"orders": [...]}``. Bodies are parsed in the
JVM with the declared document schema (money and quantities as text; a JSON
number in a text field keeps its JSON text). A body that cannot be decoded is
never dropped silently: it goes to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.schema import DOCUMENT, DOCUMENT_COLUMNS

PAGE_BODY = T.StructType([T.StructField("orders", T.ArrayType(DOCUMENT))])


def _text_fields(kind: T.DataType) -> set[str]:
    """Names of all text fields in a nested type."""
    if isinstance(kind, T.ArrayType):
        return _text_fields(kind.elementType)
    if not isinstance(kind, T.StructType):
        return set()
    return {f.name for f in kind if isinstance(f.dataType, T.StringType)}.union(*(_text_fields(f.dataType) for f in kind))


# A text field's key followed by a bare number. Quotes inside JSON strings are escaped, so no string can hold a match.
_BARE_NUMBER = rf'"({"|".join(sorted(_text_fields(DOCUMENT)))})"(\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def is_json(text: Column) -> Column:
    """Whether the text is one JSON value with nothing behind it and no single quotes around names or strings."""
    return (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & F.try_parse_json(text).isNotNull()


def parsed_body(body: Column | str = "body") -> Column:
    """The body as ``struct<orders: array<document>>``; null when it is not exactly one JSON value."""
    text = F.col(body) if isinstance(body, str) else body
    return F.when(is_json(text), F.from_json(F.regexp_replace(text, _BARE_NUMBER, '"$1"$2"$3"'), PAGE_BODY))


def undecodable_reason(body: Column, parsed: Column) -> Column:
    """``invalid_json``, ``not_object`` or ``orders_not_array`` for a body, null when it decodes.

    Most bodies decode to a non-null ``orders`` array; only the others are
    examined further, so the extra JSON passes run on few rows.
    """
    whole = F.get_json_object(body, "$")
    keys = F.json_object_keys(body)
    orders_len = F.json_array_length(F.get_json_object(body, "$.orders"))
    return (F.when(parsed["orders"].isNotNull(), F.lit(None).cast("string"))
            .when(whole.isNull() | ~F.coalesce(is_json(body), F.lit(False)), F.lit("invalid_json"))
            .when(keys.isNull(), F.lit("not_object"))
            .when(F.array_contains(keys, "orders") & orders_len.isNull(), F.lit("orders_not_array")))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Successful responses with their parsed body and undecodable reason (null when fine)."""
    ok = pages.filter(F.col("http_status") == 200)
    parsed = ok.withColumn("_parsed", parsed_body("body"))
    return parsed.withColumn("reason", undecodable_reason(F.col("body"), F.col("_parsed")))


def decode_pages(pages: DataFrame) -> DataFrame:
    """One row per order document of every successful response, with ``order_index``.

    Bodies without an ``orders`` key, with an empty array, or that are not
    valid JSON give no rows (they are listed by :func:`page_quarantine`).
    Non-200 responses give no rows. Keeps page_id, store, sync_id and
    requested_at of the page, then the full nested document.
    """
    return page_orders(pages.filter(F.col("http_status") == 200).withColumn("_parsed", parsed_body("body")))


def page_orders(parsed: DataFrame, *keep: str) -> DataFrame:
    """The rows of :func:`decode_pages` from pages that are parsed already; they ``keep`` further columns of their page."""
    exploded = parsed.select(
        "page_id", "store", "sync_id", "requested_at", *keep,
        F.posexplode(F.col("_parsed")["orders"]).alias("order_index", "doc"))
    return exploded.select(
        "page_id", "store", "sync_id", "requested_at", *keep,
        F.col("order_index").cast("int").alias("order_index"),
        *[F.col("doc")[c].alias(c) for c in DOCUMENT_COLUMNS])


def _size_or_null(c: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.size(c)).cast("int")


def decoded_page_summary(pages: DataFrame) -> DataFrame:
    """Decoded documents with their key text fields, shipping amount and array sizes."""
    d = decode_pages(pages)
    out = d.select(
        "page_id", "store", "sync_id", "requested_at", "order_index", "id", "name", "created_at",
        "cancelled_at", "financial_status", "currency", "total_price", "current_total_price",
        F.col("total_shipping_price_set")["shop_money"]["amount"].alias("total_shipping_amount"),
        _size_or_null("line_items").alias("line_count"), _size_or_null("refunds").alias("refund_count"))
    return out


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Successful responses whose body cannot be decoded, with the reason and body length."""
    return quarantined(classify_pages(pages))


def quarantined(classified: DataFrame) -> DataFrame:
    """The rows of :func:`page_quarantine` from pages that are classified already."""
    return (classified.filter(F.col("reason").isNotNull())
            .select("page_id", "store", "sync_id", "request_url", "requested_at", "reason",
                    F.char_length("body").cast("bigint").alias("body_chars")))


_ORDERS_AS_TEXT = T.StructType([T.StructField("orders", T.ArrayType(T.StringType()))])


def orders_in_body(body: Column | str = "body") -> Column:
    """Number of elements of the body's ``orders`` array; 0 for invalid JSON or no array.

    Elements are read as raw JSON text, so counting does not decode documents.
    """
    text = F.col(body) if isinstance(body, str) else body
    arr = F.when(is_json(text), F.from_json(text, _ORDERS_AS_TEXT))["orders"]
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


def read_page_files(spark, path: str) -> DataFrame:
    """Order documents from landed page files (``{"orders": [...]}`` JSON, one page per file).

    Each file is one body, decoded in the JVM with the declared page schema
    and the same validity rules as API responses. A file that cannot be
    decoded stops the read with an error instead of being dropped; a page
    without an ``orders`` key, or with an empty array, gives no rows.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("source_file"))
    parsed = raw.withColumn("_parsed", parsed_body("body"))
    reason = undecodable_reason(F.col("body"), F.col("_parsed"))
    checked = parsed.filter(F.when(reason.isNotNull(), F.raise_error(F.concat(
        F.lit("undecodable order page file ("), reason, F.lit("): "), F.col("source_file")))).otherwise(F.lit(True)))
    docs = checked.select("source_file", F.posexplode(F.col("_parsed")["orders"]).alias("order_index", "doc"))
    return docs.select("source_file", F.col("order_index").cast("int").alias("order_index"),
                       *[F.col("doc")[c].alias(c) for c in DOCUMENT_COLUMNS])
