WITH tried AS (
    SELECT topic, {{ crc32 record_key }} AS key_hash, records,
           unnest([1, 3, 6, 12, 24, 48]) AS partitions
    FROM (SELECT topic, record_key, count(*) AS records
          FROM topic_records WHERE record_key IS NOT NULL GROUP BY ALL)
)
SELECT topic, partitions, count(*) AS used_partitions, max(load)::BIGINT AS busiest_records,
       max(top_key) AS top_key_records, max(load) / (sum(load) / partitions) AS skew
FROM (SELECT topic, partitions, sum(records) AS load, max(records) AS top_key
      FROM tried GROUP BY topic, partitions, key_hash % partitions)
GROUP BY topic, partitions
