SELECT *, nullif(trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS title_key
FROM @stamped_documents
WHERE id IS NOT NULL AND stamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY stamp, object_id) = 1
