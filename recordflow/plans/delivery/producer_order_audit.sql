SELECT topic, producer_id, count(*) AS records, count(DISTINCT producer_seq) AS sends,
       records - sends AS repeats, max(producer_seq) - min(producer_seq) + 1 - sends AS missing,
       count(*) FILTER (furthest > producer_seq) AS reordered
FROM (SELECT *, max(producer_seq) OVER (PARTITION BY topic, partition_id, producer_id
                                        ORDER BY record_offset) AS furthest
      FROM topic_records
      WHERE producer_id IS NOT NULL AND producer_seq IS NOT NULL)
GROUP BY topic, producer_id
