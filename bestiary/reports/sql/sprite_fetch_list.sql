SELECT e.form_id, e.variant, e.path, 'https://assets.example/sprites/' || e.path AS url,
       CASE WHEN s.path IS NULL THEN 'missing'
            WHEN content IS NULL THEN 'failed'
            WHEN content = '' THEN 'empty'
            ELSE 'stored' END AS status,
       nullif(octet_length(content), 0) AS byte_count
FROM (
    SELECT id AS form_id, unnest(['front', 'shiny', 'back']) AS variant,
           unnest(['', 'shiny/', 'back/']) || id || '.png' AS path
    FROM first_forms
) e
LEFT JOIN sprite_files s ON s.path = e.path
