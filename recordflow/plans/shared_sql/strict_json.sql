-- The text as JSON, or null unless it is one RFC 8259 value without repeated member names.
-- DuckDB alone would accept NaN, Infinity, trailing commas and repeated names.
CASE WHEN json_valid($input)
      AND NOT regexp_matches(regexp_replace($input, '"([^"\\]|\\.)*"', '""', 'g'),
                             '(?i)nan|inf|,\s*[\]}]')
      AND (SELECT count(*) = count(DISTINCT (node.parent, node.key))
           FROM json_tree(CASE WHEN json_valid($input) THEN $input END) AS node)
     THEN $input::JSON END
