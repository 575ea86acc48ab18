SELECT row_number() OVER (ORDER BY id) AS position, id::VARCHAR AS line FROM first_forms
