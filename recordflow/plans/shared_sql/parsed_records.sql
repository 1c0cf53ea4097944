-- Every record with its value as text (null unless UTF-8) and as a document (null unless JSON).
SELECT *, {{ strict_json value_text }} AS document
FROM (SELECT *, try(decode(record_value)) AS value_text FROM topic_records)
