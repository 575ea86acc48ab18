WITH main_forms AS (
    SELECT * FROM (
        SELECT species_id, min(id) AS form_id FROM first_forms WHERE is_default <> 0 GROUP BY ALL
    ) LEFT JOIN stat_sheets USING (form_id)
)
SELECT c.species_id, p.species_id AS parent_id,
       c.stats[1]::BIGINT - p.stats[1] AS hp_gain,
       c.stats[2]::BIGINT - p.stats[2] AS attack_gain,
       c.stats[3]::BIGINT - p.stats[3] AS defense_gain,
       c.stats[4]::BIGINT - p.stats[4] AS sp_attack_gain,
       c.stats[5]::BIGINT - p.stats[5] AS sp_defense_gain,
       c.stats[6]::BIGINT - p.stats[6] AS speed_gain,
       c.total - p.total AS total_gain
FROM first_species s
JOIN main_forms c ON c.species_id = s.id
JOIN main_forms p ON p.species_id = s.evolves_from_species_id
WHERE p.species_id IN (SELECT id FROM first_species)
