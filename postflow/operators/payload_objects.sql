-- Each record with its payload as `text`, and the payload's first JSON value as `doc` if that is
-- a complete object. Objects are followed to a depth of four.
WITH texts AS (
    SELECT *,
           coalesce(try(decode(msg_value)),
                    decode(regexp_replace(msg_value::VARCHAR, '\\xF[5-9A-F]', '\\xEF\\xBF\\xBD', 'g')::BLOB,
                           'replace')) AS text
    FROM topic_records
), requoted AS (
    SELECT *,
           CASE WHEN contains(text, '''') THEN array_to_string(list_transform(
                    regexp_extract_all(text, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|.$$),
                    lambda token: CASE WHEN token LIKE '''%''' THEN
                        '"' || regexp_replace(replace(token[2:-2], '\''', ''''), '\\?"', '\\"', 'g') || '"'
                    ELSE token END), '')
                ELSE text END AS strict
    FROM texts
), first_values AS (
    SELECT *,
           regexp_extract(strict,
               '(?s)^[ \t\r\n]*' || repeat($$\{(?:"(?:[^"\\]|\\.)*"|[^{}"]|$$, 4) || ' ' || repeat(')*\}', 4)
           ) AS candidate
    FROM requoted
)
SELECT * EXCLUDE (strict, candidate), CASE WHEN json_valid(candidate) THEN candidate END AS doc
FROM first_values
