SELECT * EXCLUDE (scraped_at) FROM {{ scraped_samples }}
