-- The well-formed sample lines of the distinct successful scrapes.
SELECT scrape_id, line_no, job_name, instance_name, part.name AS metric_name,
       coalesce(array_to_string(list_sort(pairs), ','), '') AS label_text,
       coalesce(epoch_ms(try_cast(part.millis AS BIGINT)) AT TIME ZONE 'UTC', scraped_at) AS sample_ts,
       try_cast(part.number AS DOUBLE) AS sample_value, scraped_at
FROM (SELECT *,
             regexp_extract(trim(line, ' ' || chr(9) || chr(13)),
                 '^([A-Za-z_:][\w:]*)'
                 || '(\{(?:[A-Za-z_]\w*="(?:[^"\\]|\\.)*",)*(?:[A-Za-z_]\w*="(?:[^"\\]|\\.)*")?\})?'
                 || ' +([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)(?: +(\d{1,13}))?$',
                 ['name', 'labels', 'number', 'millis']) AS part,
             regexp_extract_all(part['labels'], '\w+="(?:[^"\\]|\\.)*"') AS pairs
      FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line,
                   generate_subscripts(lines, 1) - 1 AS line_no
            FROM (SELECT DISTINCT * EXCLUDE (body_text), string_split(body_text, chr(10)) AS lines
                  FROM scrape_bodies WHERE http_status = 200)))
WHERE part.name <> '' AND list_unique([split_part(pair, '=', 1) FOR pair IN pairs]) = len(pairs)
