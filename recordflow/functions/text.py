"""Conversions between payload bytes, text and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    repeat,
    split,
    substring,
    try_validate_utf8,
    validate_utf8,
    when,
    xxhash64,
)

from recordflow.functions.columns import ColumnOrName, as_column

_DECODERS = {
    "replace": make_valid_utf8,
    "null": try_validate_utf8,
    "fail": validate_utf8,
}


def to_bytes(text: ColumnOrName) -> Column:
    """Encode a string as UTF-8, preserving null and empty values. Binary input is unchanged."""
    return as_column(text).cast("binary")


def to_text(payload: ColumnOrName, on_invalid: str = "replace") -> Column:
    """Decode bytes as UTF-8.

    ``on_invalid`` controls how invalid bytes are handled: ``"replace"`` substitutes one U+FFFD for
    each maximal ill-formed subpart, ``"null"`` returns null and ``"fail"`` fails the job.
    """
    if on_invalid not in _DECODERS:
        raise ValueError(
            f"on_invalid must be one of {sorted(_DECODERS)}, not {on_invalid!r}"
        )
    return _DECODERS[on_invalid](as_column(payload).cast("string"))


def split_lines(text: ColumnOrName, keep_empty: bool = True) -> Column:
    """Split text on line feeds only, without trimming whitespace.

    A trailing line feed does not produce an extra empty line.
    """
    text = as_column(text)
    if not keep_empty:
        return array_remove(split(text, "\n"), "")
    return when(text != "", split(regexp_replace(text, r"\n\z", ""), "\n"))


def pad_left(text: Column, width: int) -> Column:
    """Left-pad with spaces to ``width`` bytes. Unlike ``lpad``, this never truncates."""
    return concat(repeat(lit(" "), width - octet_length(text)), text)


def safe_folder_name(name: ColumnOrName) -> Column:
    """Build a safe directory name from a sanitized prefix and a hash of the full string.

    The hash disambiguates names that a file system would conflate or reject, such as empty names,
    very long names or names that differ only in case.
    """
    prefix = substring(regexp_replace(name, "[^A-Za-z0-9._-]", "_"), 1, 64)
    return concat(prefix, lit("-"), F.hex(xxhash64(name)))
