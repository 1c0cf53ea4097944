-- Every line of every console input, numbered from 0. An empty last piece is no line.
SELECT * EXCLUDE (pieces)
FROM (SELECT * EXCLUDE (typed_text), unnest(pieces) AS line,
             generate_subscripts(pieces, 1) - 1 AS line_no
      FROM (SELECT *, string_split(typed_text, chr(10)) AS pieces FROM console_inputs))
WHERE line <> '' OR line_no < len(pieces) - 1
