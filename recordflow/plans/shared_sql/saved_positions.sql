-- Each group's last committed position in each partition.
SELECT group_id, topic, partition_id, arg_max(next_offset, commit_id) AS saved_offset
FROM offset_commits
GROUP BY ALL
