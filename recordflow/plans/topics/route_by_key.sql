-- 1540483477 is the multiplier of MurmurHash2 and 2538058380 its seed.
WITH split AS (
    SELECT *, octet_length(record_key) AS size,
           [('0x' || word[7:8] || word[5:6] || word[3:4] || word[1:2])::BIGINT
            FOR word IN regexp_extract_all(hex(record_key), '.{1,8}')] AS words
    FROM topic_records
), hashed AS (
    SELECT *,
           [word * 1540483477 % 4294967296 FOR word IN words[:size // 4]] AS spread,
           list_reduce(spread, lambda state, word: xor(
               state * 1540483477, xor(word, word >> 24) * 1540483477) % 4294967296,
               xor(2538058380, size)) AS body,
           if(size % 4 = 0, body, xor(body, words[-1]) * 1540483477 % 4294967296) AS whole,
           xor(whole, whole >> 13) * 1540483477 % 4294967296 AS mixed
    FROM split
)
SELECT topic, partition_id, record_offset,
       (coalesce({{ crc32 record_key }}, record_offset % 3 + 3) % 3)::INTEGER AS crc_partition,
       (coalesce(xor(mixed, mixed >> 15) & 2147483647, record_offset % 3 + 3) % 3)::INTEGER
           AS murmur_partition
FROM hashed
