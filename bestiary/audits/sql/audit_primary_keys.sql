SELECT source_name, key_text, count(*) AS row_count, min(line_no) AS first_line_no
FROM (
    SELECT 'species' AS source_name, id::VARCHAR AS key_text, line_no FROM species
    UNION ALL SELECT 'forms', id::VARCHAR, line_no FROM forms
    UNION ALL SELECT 'moves', id::VARCHAR, line_no FROM moves
    UNION ALL SELECT 'evolutions', id::VARCHAR, line_no FROM evolutions
    UNION ALL SELECT 'form_stats', form_id || '|' || stat_id, line_no FROM form_stats
    UNION ALL SELECT 'type_efficacy', damage_type_id || '|' || target_type_id, line_no
              FROM type_efficacy
    UNION ALL SELECT file_name, form_id || '|' || slot, line_no
              FROM memberships WHERE file_name IN ('form_types', 'form_abilities')
    UNION ALL SELECT file_name, species_id || '|' || egg_group_id, line_no
              FROM memberships WHERE file_name = 'species_egg_groups'
    UNION ALL SELECT 'learnsets',
                     form_id || '|' || version_group_id || '|' || move_id || '|' || method_id, line_no
              FROM learnsets
)
WHERE key_text IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
