SELECT partition_id, record_offset,
       concat('Consumed event from topic purchases: key = ', {{ lenient_text record_key }},
              ' value = ', {{ lenient_text record_value }}) AS line
FROM topic_records
WHERE topic = 'purchases'
