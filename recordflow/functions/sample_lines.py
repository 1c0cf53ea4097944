"""Parse and format metric sample lines: ``NAME{LABEL="text",...} NUMBER [EPOCH_MILLISECONDS]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    unix_millis,
    when,
)

from recordflow.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_LABEL_NAME = r"[A-Za-z_]\w*+"
_LABEL_VALUE = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_LABEL_PAIR = rf'{_LABEL_NAME}="{_LABEL_VALUE}"'
_LABEL_PAIR_GROUPS = rf'(?s)({_LABEL_NAME})="({_LABEL_VALUE})"'
_OPTIONAL_WHITESPACE = r"[ \t\r]*+"
DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_SAMPLE_LINE = (
    rf"(?s)\A{_OPTIONAL_WHITESPACE}([A-Za-z_:]\w*+(?::\w*+)*+)"
    rf"(?:\{{(?:({_LABEL_PAIR}(?:,{_LABEL_PAIR})*+),?+)?\}})?"
    rf" ++({DECIMAL}|NaN|[+-]Inf)"
    rf"(?: ++(\d{{1,13}}+))?{_OPTIONAL_WHITESPACE}\z"
)


def is_blank_or_comment(line: ColumnOrName) -> Column:
    """Check whether a line is blank or a ``#`` comment."""
    return as_column(line).rlike(rf"\A{_OPTIONAL_WHITESPACE}(?:#|\z)")


def parse_sample_line(line: ColumnOrName) -> Column:
    """Parse a sample line into four strings: metric name, labels, value and timestamp.

    The labels and timestamp may be empty. Leading and trailing spaces, tabs and carriage returns
    are ignored. A malformed line returns a single-element array.
    """
    return split(regexp_replace(line, _SAMPLE_LINE, "$1\n$2\n$3\n$4"), "\n")


def has_distinct_labels(sorted_labels: ColumnOrName) -> Column:
    """Check that names are unique in :func:`label_text` output, where duplicates are adjacent."""
    return as_column(sorted_labels).rlike(
        rf'(?s)\A(?:(\w++)="{_LABEL_VALUE}"(?:,(?!\1=)|\z))*+\z'
    )


def label_pairs(labels: ColumnOrName) -> Column:
    """Extract the raw ``LABEL="text"`` pairs from a comma-separated label string."""
    return regexp_extract_all(labels, lit(_LABEL_PAIR_GROUPS), 0)


def label_names(labels: ColumnOrName) -> Column:
    """Extract the label names from a comma-separated label string."""
    return regexp_extract_all(labels, lit(_LABEL_PAIR_GROUPS), 1)


def sort_label_pairs(pairs: ColumnOrName) -> Column:
    """Drop null pairs and sort the rest bytewise. A null array is treated as empty."""
    return coalesce(sort_array(array_compact(pairs)), array())


def label_text(pairs: ColumnOrName) -> Column:
    """Build a series' canonical label string: non-null pairs, sorted bytewise, comma-separated."""
    return concat_ws(",", sort_array(pairs))


def label_map(labels: ColumnOrName) -> Column:
    """Parse a comma-separated label string into a map of names to unescaped values."""
    values = regexp_extract_all(labels, lit(_LABEL_PAIR_GROUPS), 2)
    unescaped = when(as_column(labels).contains("\\"), transform(values, _unescape))
    return map_from_arrays(label_names(labels), unescaped.otherwise(values))


def _unescape(text: Column) -> Column:
    with_newlines = regexp_replace(text, r"\G((?:[^\\]|\\[^n])*+)\\n", "$1\n")
    return regexp_replace(with_newlines, r"(?s)\\(.)", "$1")


def _format_label_pair(label: str, text: ColumnOrName) -> Column:
    escaped = replace(regexp_replace(text, r'[\\"]', r"\\$0"), lit("\n"), lit(r"\n"))
    return concat(lit(f'{label}="'), escaped, lit('"'))


def format_sample_line() -> Column:
    """Format a sample row as a single line, adding ``job`` and ``instance`` labels.

    Existing labels that would conflict with these are prefixed with ``exported_``.
    """
    names = label_names("label_text")

    def prefix_if_conflicting(pair: Column) -> Column:
        base_name = regexp_extract(pair, r"\A(?:exported_)*+(job|instance)=", 1)
        has_conflict = array_contains(names, base_name)
        return when(has_conflict, concat(lit("exported_"), pair)).otherwise(pair)

    labels = concat_ws(
        ",",
        transform(label_pairs("label_text"), prefix_if_conflicting),
        _format_label_pair("job", "job_name"),
        _format_label_pair("instance", "instance_name"),
    )
    return concat_ws(
        " ",
        concat("metric_name", lit("{"), labels, lit("}")),
        col("sample_value").cast("string"),
        unix_millis("sample_ts").cast("string"),
    )
