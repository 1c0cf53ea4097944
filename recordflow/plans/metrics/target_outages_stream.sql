WITH scrapes AS (
    SELECT *, count(*) FILTER (http_status = 200) OVER target AS successes,
           lead(scraped_at) OVER target AS next_at
    FROM (SELECT DISTINCT * FROM scrape_bodies)
    WINDOW target AS (PARTITION BY job_name, instance_name ORDER BY scraped_at, scrape_id)
)
SELECT first(scrape_id ORDER BY scraped_at, scrape_id) AS first_scrape_id, job_name, instance_name,
       min(scraped_at) AS down_at, list(scraped_at ORDER BY scraped_at)[3] AS alert_at,
       count(*) AS failed_scrapes, last(next_at ORDER BY scraped_at, scrape_id) AS recovered_at
FROM scrapes
WHERE http_status IS DISTINCT FROM 200
GROUP BY job_name, instance_name, successes
HAVING count(*) >= 3
