SELECT path, nullif(to_base64(content), '') AS encoded, nullif(content, ''::BLOB) AS decoded
FROM sprite_files
