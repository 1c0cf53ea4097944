SELECT request_id, accepted, if(accepted, 201, 400) AS http_status,
       CASE WHEN accepted
            THEN row_number() OVER (PARTITION BY accepted ORDER BY received_at, request_id) - 1
       END AS record_offset,
       CASE WHEN accepted THEN body_text END AS value_text
FROM (SELECT *, coalesce(json_type({{ strict_json body_text }}) IN ('OBJECT', 'ARRAY'), false)
                    AS accepted
      FROM (SELECT DISTINCT * FROM order_requests))
