SELECT scrape_id, job_name, instance_name, scraped_at AS gap_start, gap_end,
       floor(intervals + 0.5)::BIGINT - 1 AS missed
FROM (SELECT *, lead(scraped_at) OVER (PARTITION BY job_name, instance_name
                                       ORDER BY scraped_at, scrape_id) AS gap_end,
             (epoch_us(gap_end) - epoch_us(scraped_at)) / (interval_s * 1e6) AS intervals
      FROM (SELECT DISTINCT * FROM scrape_bodies))
WHERE interval_s > 0 AND intervals > 1.5
