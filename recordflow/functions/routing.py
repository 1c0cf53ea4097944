"""Key hash functions that messaging clients use to assign records to partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    crc32,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from recordflow.functions.columns import ColumnOrName

# 32-bit MurmurHash2 constants: the seed used by JVM clients and the algorithm's multiplier.
MURMUR_SEED = 0x9747B28C
MURMUR_MULTIPLIER = 0x5BD1E995


def _murmur_multiply(word: Column) -> Column:
    # A 32-bit word times the 31-bit multiplier fits in a bigint, avoiding ANSI overflow errors.
    return (word * MURMUR_MULTIPLIER).bitwiseAND(0xFFFFFFFF)


def _xor_shift(word: Column, num_bits: int) -> Column:
    return word.bitwiseXOR(shiftright(word, num_bits))


def _parse_little_endian_hex(digits: Column) -> Column:
    """Parse up to four hex-encoded bytes into a little-endian integer and a full-word flag."""
    reversed_hex = concat(*(substring(digits, start, 2) for start in (7, 5, 3, 1)))
    bits = conv(reversed_hex, 16, 10).cast("bigint")
    return struct(bits.alias("bits"), (F.length(digits) == 8).alias("whole"))


def murmur2(key: ColumnOrName) -> Column:
    """Compute the MurmurHash2 of a binary key, with the sign bit cleared."""
    length = octet_length(key)
    words = transform(
        regexp_extract_all(F.hex(key), lit(".{1,8}"), 0), _parse_little_endian_hex
    )

    def mix_word(acc: Column, word: Column) -> Column:
        mixed = _murmur_multiply(_xor_shift(_murmur_multiply(word["bits"]), 24))
        return when(word["whole"], _murmur_multiply(acc).bitwiseXOR(mixed)).otherwise(
            _murmur_multiply(acc.bitwiseXOR(word["bits"]))
        )

    def finalize(acc: Column) -> Column:
        return _xor_shift(_murmur_multiply(_xor_shift(acc, 13)), 15).bitwiseAND(
            0x7FFFFFFF
        )

    return aggregate(
        words, length.cast("bigint").bitwiseXOR(MURMUR_SEED), mix_word, finalize
    )


KEY_HASHES = {"crc32": crc32, "murmur2": murmur2}


def partition_for(
    key: ColumnOrName,
    num_partitions: Column | int,
    spread: ColumnOrName,
    key_hash: str = "crc32",
) -> Column:
    """Hash a binary key to a partition ID in ``[0, num_partitions)``.

    Clients built on the C library use ``"crc32"``; JVM, Node and pure Python clients use
    ``"murmur2"``. Rows with a null key are partitioned by the integer ``spread`` instead.
    """
    if key_hash not in KEY_HASHES:
        raise ValueError(
            f"key_hash must be one of {sorted(KEY_HASHES)}, not {key_hash!r}"
        )
    return pmod(coalesce(KEY_HASHES[key_hash](key), spread), lit(num_partitions))
