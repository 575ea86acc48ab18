SELECT s.id AS species_id, count(DISTINCT a.egg_group_id)::INTEGER AS group_count,
       count(DISTINCT b.species_id) AS partner_count
FROM first_species s
LEFT JOIN group_members a ON a.species_id = s.id
LEFT JOIN group_members b ON b.egg_group_id = a.egg_group_id AND b.species_id <> s.id
GROUP BY ALL
