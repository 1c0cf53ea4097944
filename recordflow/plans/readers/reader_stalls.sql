SELECT run_id, poll_no, group_id, polled_at,
       lag(polled_at) OVER (PARTITION BY run_id ORDER BY poll_no) AS stalled_since,
       epoch_us(polled_at) - epoch_us(stalled_since) AS stall_us
FROM poll_results
QUALIFY stall_us > 300000000
