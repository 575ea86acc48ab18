SELECT id AS species_id, identifier AS name,
       coalesce(ids, []) AS egg_group_ids, coalesce(group_names, []) AS egg_groups
FROM first_species
LEFT JOIN (
    SELECT species_id AS id, list(egg_group_id ORDER BY egg_group_id) AS ids,
           list(egg_group ORDER BY egg_group_id) AS group_names
    FROM group_members GROUP BY ALL
) USING (id)
