SELECT * FROM (
    SELECT f.id AS form_id,
           NOT EXISTS (FROM first_species WHERE id = f.species_id) AS no_species,
           (6 - coalesce((SELECT filled FROM stat_sheets WHERE form_id = f.id), 0))::INTEGER
               AS missing_stats,
           NOT EXISTS (FROM type_slots WHERE form_id = f.id AND slot = 1) AS no_type,
           NOT EXISTS (FROM first_form_abilities s JOIN first_abilities a ON a.id = s.ability_id
                       WHERE s.form_id = f.id) AS no_ability,
           NOT EXISTS (FROM usable_lines WHERE form_id = f.id) AS no_moves,
           NOT EXISTS (FROM pictures WHERE form_id = f.id AND front_default IS NOT NULL) AS no_sprite,
           NOT EXISTS (FROM first_genera WHERE species_id = f.species_id) AS no_genus
    FROM first_forms f
)
WHERE no_species OR missing_stats > 0 OR no_type OR no_ability OR no_moves OR no_sprite OR no_genus
