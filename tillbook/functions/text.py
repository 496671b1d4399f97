"""Text decoding and field splitting for the historical sales export."""

from pyspark.sql import Column, functions as F


def _cp1252_differences() -> tuple[str, str]:
    """Characters where Windows-1252 differs from ISO-8859-1.

    Both encodings agree outside bytes 0x80-0x9F. Inside that range ISO-8859-1
    maps byte b to U+00b, while Windows-1252 maps most of them to printable
    characters (0x80 euro sign, 0x8A S caron, 0x9C oe ligature, ...). The table
    is derived from Python's own ``cp1252`` codec; the five bytes that
    Windows-1252 leaves undefined keep their ISO-8859-1 meaning.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        if ch != chr(b):
            src.append(chr(b))
            dst.append(ch)
    return "".join(src), "".join(dst)


CP1252_FROM, CP1252_TO = _cp1252_differences()


def cp1252_decode(binary: Column) -> Column:
    """Decode Windows-1252 bytes to a string.

    Spark rejects the ``windows-1252`` charset unless a legacy setting is on, so
    the bytes are decoded as ISO-8859-1 (one character per byte, lossless) and
    the characters that differ are translated afterwards.
    """
    return F.translate(F.decode(binary, "ISO-8859-1"), CP1252_FROM, CP1252_TO)


def strip_quotes(text: Column) -> Column:
    """Remove all leading and trailing double quotes."""
    return F.btrim(text, F.lit('"'))


def split_fields(text: Column) -> Column:
    """Split a line at every comma into an array of pieces (no quoting rules)."""
    return F.split(text, ",", -1)


def field_at(pieces: Column, n: int) -> Column:
    """The n-th (1-based) piece; '' past the end of the array."""
    return F.coalesce(F.try_element_at(pieces, F.lit(n)), F.lit(""))
