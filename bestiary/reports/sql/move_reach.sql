SELECT m.id AS move_id, m.identifier, count(e.move_id) AS entry_count,
       count(DISTINCT f.id) AS form_count, count(DISTINCT s.id) AS species_count,
       count(DISTINCT version_group_id) AS game_count, min(version_group_id) AS first_game,
       min(level) FILTER (level > 0) AS lowest_level
FROM first_moves m
LEFT JOIN entries e ON e.move_id = m.id
LEFT JOIN first_forms f ON f.id = e.form_id
LEFT JOIN first_species s ON s.id = f.species_id
GROUP BY ALL
