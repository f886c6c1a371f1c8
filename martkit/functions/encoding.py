"""Encoding detection and decoding for UTF-8 and Windows-1251 text."""

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, contains, decode, lit, startswith, substr, when

UTF_8 = "utf-8"
FALLBACK_ENCODING = "Windows-1251"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()

# The only byte that is undefined in Windows-1251.
_UNASSIGNED_BYTE = b"\x98"

_JAVA_CHARSETS_CONF = "spark.sql.legacy.javaCharsets"
_charset_conf_lock = threading.Lock()


def is_utf_8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def get_encoding_name(is_valid_utf8: Column) -> Column:
    """Return the encoding name for a UTF-8 validity flag. One invalid byte selects the fallback for all content."""
    return when(is_valid_utf8, UTF_8).when(is_valid_utf8.isNotNull(), FALLBACK_ENCODING)


def strip_byte_order_mark(content: Column) -> Column:
    """Strip the leading BOM, if any, from a file's content when its ``encoding`` is UTF-8."""
    has_bom = (col("encoding") == UTF_8) & startswith(content, lit(BYTE_ORDER_MARK))
    return when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )


def decoded(df: DataFrame, content: Column) -> DataFrame:
    """Add a ``text`` column by decoding ``content`` with the row's ``encoding``. Undecodable content gives null.

    Spark supports Windows-1251 only with a legacy session config. Expressions capture the config
    value at analysis time, so it is enabled only while the column is added.
    """
    is_decodable = ~contains(content, lit(_UNASSIGNED_BYTE))
    text = when(col("encoding") == UTF_8, content.cast("string")).when(
        is_decodable, decode(content, FALLBACK_ENCODING)
    )
    conf = df.sparkSession.conf
    with _charset_conf_lock:
        previous_value = conf.get(_JAVA_CHARSETS_CONF, None)
        conf.set(_JAVA_CHARSETS_CONF, "true")
        try:
            return df.withColumn("text", text)
        finally:
            if previous_value is None:
                conf.unset(_JAVA_CHARSETS_CONF)
            else:
                conf.set(_JAVA_CHARSETS_CONF, previous_value)
