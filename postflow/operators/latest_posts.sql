SELECT * FROM @stamped_documents
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY stamp DESC NULLS LAST, object_id DESC) = 1
