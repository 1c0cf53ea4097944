-- The unsigned CRC-32 of a blob, bit by bit.
CASE WHEN $input IS NOT NULL THEN xor(4294967295, list_reduce(
    flatten([[('0x' || byte)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
             FOR byte IN regexp_extract_all(hex($input), '..')]),
    lambda crc, bits: xor(xor(crc, bits) >> 1, (xor(crc, bits) & 1) * 3988292384),
    4294967295)) END
