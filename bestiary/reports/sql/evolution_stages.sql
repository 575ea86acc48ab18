SELECT species_id,
       CASE WHEN parent IS NULL THEN 'rooted'
            WHEN parent IN (SELECT id FROM first_species) THEN 'cyclic'
            ELSE 'broken' END AS status,
       IF(p.id IS NULL, ancestor_id, NULL) AS root_id,
       IF(p.id IS NULL, distance, NULL) AS depth
FROM lineages LEFT JOIN first_species p ON p.id = parent
QUALIFY distance = max(distance) OVER (PARTITION BY species_id)
