WITH RECURSIVE
roles AS (
    SELECT version_group_id, move_id, species_id, bool_or(learn_method <> 'inherited') AS is_source
    FROM species_entries GROUP BY ALL
),
seats AS (SELECT * FROM roles JOIN group_members USING (species_id)),
offers AS (
    SELECT version_group_id, move_id, egg_group_id, 1 AS steps FROM seats WHERE is_source
    UNION
    SELECT version_group_id, move_id, onward.egg_group_id, steps + 1
    FROM offers
    JOIN seats heir USING (version_group_id, move_id, egg_group_id)
    JOIN group_members onward USING (species_id)
    WHERE NOT heir.is_source AND steps <= (SELECT count(*) FROM first_egg_groups)
)
SELECT version_group_id, move_id, species_id, min(steps) AS step_count
FROM roles
LEFT JOIN group_members USING (species_id)
LEFT JOIN offers USING (version_group_id, move_id, egg_group_id)
WHERE NOT is_source
GROUP BY ALL
