WITH
required AS (
    SELECT source_name, unnest(string_split(column_names, ' ')) AS column_name
    FROM (
        VALUES ('generations', 'id identifier'), ('types', 'id identifier'),
               ('egg_groups', 'id identifier'), ('abilities', 'id identifier is_main_series'),
               ('species', 'id identifier is_baby has_gender_differences forms_switchable'),
               ('species', 'is_legendary is_mythical'),
               ('forms', 'id identifier is_default'), ('moves', 'id identifier priority'),
               ('form_stats', 'form_id stat_id base_stat effort'), ('form_types', 'form_id slot'),
               ('form_abilities', 'form_id slot is_hidden'),
               ('species_egg_groups', 'species_id egg_group_id'),
               ('type_efficacy', 'damage_type_id target_type_id damage_factor'),
               ('ability_prose', 'ability_id'), ('flavor_text', 'species_id version_id'),
               ('evolutions', 'id needs_overworld_rain turn_upside_down'),
               ('learnsets', 'form_id version_group_id move_id method_id')
    ) lists (source_name, column_names)
),
-- line_no is never null, so its count is the number of rows.
counts AS (
    SELECT file_name AS source_name, count(COLUMNS(*)) FROM lookups GROUP BY file_name
    UNION ALL BY NAME
    SELECT file_name AS source_name, count(COLUMNS(*)) FROM memberships GROUP BY file_name
    UNION ALL BY NAME
    SELECT file_name AS source_name, count(COLUMNS(*)) FROM local_texts GROUP BY file_name
    UNION ALL BY NAME SELECT 'species' AS source_name, count(COLUMNS(*)) FROM species
    UNION ALL BY NAME SELECT 'forms' AS source_name, count(COLUMNS(*)) FROM forms
    UNION ALL BY NAME SELECT 'moves' AS source_name, count(COLUMNS(*)) FROM moves
    UNION ALL BY NAME SELECT 'form_stats' AS source_name, count(COLUMNS(*)) FROM form_stats
    UNION ALL BY NAME SELECT 'type_efficacy' AS source_name, count(COLUMNS(*)) FROM type_efficacy
    UNION ALL BY NAME SELECT 'evolutions' AS source_name, count(COLUMNS(*)) FROM evolutions
    UNION ALL BY NAME SELECT 'learnsets' AS source_name, count(COLUMNS(*)) FROM learnsets
)
SELECT source_name, column_name, coalesce(line_no, 0) AS row_count,
       coalesce(line_no - filled, 0) AS null_rows
FROM required
LEFT JOIN (
    FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (source_name, line_no))))
) USING (source_name, column_name)
