WITH busiest AS (
    SELECT topic, partition_id, count(*) / avg(count(*)) OVER (PARTITION BY topic) AS skew
    FROM topic_records
    GROUP BY topic, partition_id
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, partition_id) = 1
), keyed AS (
    SELECT topic, partition_id, hex(record_key) AS key_hex, count(*) AS records
    FROM topic_records
    WHERE record_key IS NOT NULL
    GROUP BY ALL
), top_keys AS (
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY records DESC, key_hex) = 1
), split AS (
    SELECT topic, count(*) AS split_keys
    FROM (SELECT topic FROM keyed GROUP BY topic, key_hex HAVING count(*) > 1)
    GROUP BY topic
)
SELECT topic, partition_id AS busiest_partition, skew, key_hex AS top_key_hex,
       records AS top_key_records, coalesce(split_keys, 0) AS split_keys
FROM busiest LEFT JOIN top_keys USING (topic, partition_id) LEFT JOIN split USING (topic)
