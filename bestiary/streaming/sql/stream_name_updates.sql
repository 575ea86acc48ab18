SELECT * FROM (
    SELECT 'genus' AS kind, species_id AS id, genus AS new_text, line_no FROM local_texts
    WHERE file_name = 'species_names' AND language_id = 9 AND genus <> ''
      AND species_id IN (SELECT id FROM first_species)
    UNION ALL
    SELECT 'move_name', move_id, name, line_no FROM local_texts
    WHERE file_name = 'move_names' AND language_id = 9 AND move_id IN (SELECT id FROM first_moves)
)
QUALIFY line_no = max(line_no) OVER (PARTITION BY kind, id)
