SELECT * FROM (
    SELECT l.species_id, e.version_group_id, e.move_id,
           arg_min(l.ancestor_id, l.distance) AS ancestor_id, min(l.distance) AS distance
    FROM lineages l JOIN species_entries e ON e.species_id = l.ancestor_id
    WHERE l.distance > 0
    GROUP BY ALL
)
SEMI JOIN species_entries playing USING (species_id, version_group_id)
ANTI JOIN species_entries learning USING (species_id, version_group_id, move_id)
