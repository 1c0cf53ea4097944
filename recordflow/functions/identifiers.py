"""ID generation and sampling that are deterministic across task and send retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    get,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    translate,
    xxhash64,
)

from recordflow.functions.columns import ColumnOrName
from recordflow.functions.documents import to_json


def order_id(*key_cols: str) -> Column:
    """Generate a lowercase UUID in version 4 format.

    If ``key_cols`` are given, the UUID is derived from their values and is stable across retries.
    Otherwise it is random.
    """
    if not key_cols:
        return expr("uuid()")
    digest = sha2(to_json(struct(*key_cols)), 256)
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        substring(digest, 1, 8),
        substring(digest, 9, 4),
        concat(lit("4"), substring(digest, 14, 3)),
        concat(variant, substring(digest, 18, 3)),
        substring(digest, 21, 12),
    )


def draw(choices: Sequence[str], row_id: ColumnOrName, seed: str) -> Column:
    """Sample uniformly from ``choices`` by hash, independently for each row and seed."""
    if not choices:
        raise ValueError("there must be at least one choice to draw from")
    index = pmod(xxhash64(lit(seed), row_id), lit(len(choices)))
    return get(lit(list(choices)), index.cast("int"))
