SELECT a.species_id, b.species_id AS partner_id, p.identifier AS partner_name,
       list(egg_group_id ORDER BY egg_group_id) AS shared_group_ids
FROM group_members a
JOIN group_members b USING (egg_group_id)
JOIN first_species p ON p.id = b.species_id
WHERE a.species_id IN (SELECT id FROM first_species WHERE identifier = 'thistlenub')
  AND a.species_id <> b.species_id
GROUP BY ALL
