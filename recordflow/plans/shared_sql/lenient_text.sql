-- A blob as UTF-8 text with one U+FFFD for each maximal ill-formed subpart. The pattern cuts the
-- bytes, in hexadecimal, into characters, beginnings of characters and single stray bytes.
coalesce(try(decode($input)), array_to_string(
    [coalesce(try(decode(unhex(piece))), chr(65533))
     FOR piece IN regexp_extract_all(hex($input),
         '(C[2-9A-F]|D.)[89AB].|(E0[AB].|E[1-9ABCEF][89AB].|ED[89].)([89AB].)?'
         || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|..')], ''))
