WITH
links (source_name, column_name, parent) AS (
    VALUES ('types', 'generation_id', 'generations'), ('abilities', 'generation_id', 'generations'),
           ('species', 'generation_id', 'generations'), ('moves', 'generation_id', 'generations'),
           ('species', 'evolves_from_species_id', 'species'), ('forms', 'species_id', 'species'),
           ('species_egg_groups', 'species_id', 'species'), ('flavor_text', 'species_id', 'species'),
           ('evolutions', 'evolved_species_id', 'species'),
           ('evolutions', 'trade_species_id', 'species'),
           ('form_stats', 'form_id', 'forms'), ('form_types', 'form_id', 'forms'),
           ('form_abilities', 'form_id', 'forms'), ('learnsets', 'form_id', 'forms'),
           ('form_types', 'type_id', 'types'), ('moves', 'type_id', 'types'),
           ('type_efficacy', 'damage_type_id', 'types'), ('type_efficacy', 'target_type_id', 'types'),
           ('form_abilities', 'ability_id', 'abilities'), ('ability_prose', 'ability_id', 'abilities'),
           ('species_egg_groups', 'egg_group_id', 'egg_groups'),
           ('learnsets', 'move_id', 'moves'), ('evolutions', 'known_move_id', 'moves')
),
all_rows AS (
    SELECT file_name AS source_name, id, generation_id, ability_id FROM lookups
    UNION ALL BY NAME
    SELECT 'species' AS source_name, id, generation_id, evolves_from_species_id FROM species
    UNION ALL BY NAME SELECT 'forms' AS source_name, id, species_id FROM forms
    UNION ALL BY NAME SELECT 'moves' AS source_name, id, generation_id, type_id FROM moves
    UNION ALL BY NAME SELECT 'evolutions' AS source_name, evolved_species_id FROM evolutions
    UNION ALL BY NAME SELECT 'form_stats' AS source_name, form_id FROM form_stats
    UNION ALL BY NAME SELECT 'learnsets' AS source_name, form_id, move_id FROM learnsets
    UNION ALL BY NAME SELECT 'type_efficacy' AS source_name, COLUMNS('_id$') FROM type_efficacy
    UNION ALL BY NAME SELECT file_name AS source_name, COLUMNS('_id$') FROM memberships
    UNION ALL BY NAME SELECT file_name AS source_name, species_id FROM local_texts
),
cells AS (
    SELECT source_name, column_name, number
    FROM all_rows UNPIVOT (number FOR column_name IN (COLUMNS(* EXCLUDE (source_name))))
    UNION ALL SELECT source_name, column_name, number FROM number_cells
)
SELECT l.source_name, l.column_name, count(c.number) AS checked_rows,
       count(c.number) FILTER (p.id IS NULL) AS orphan_rows,
       count(DISTINCT c.number) FILTER (p.id IS NULL) AS orphan_values
FROM links l
LEFT JOIN cells c USING (source_name, column_name)
LEFT JOIN (SELECT DISTINCT source_name, id FROM all_rows) p
       ON p.source_name = l.parent AND p.id = c.number
GROUP BY ALL
