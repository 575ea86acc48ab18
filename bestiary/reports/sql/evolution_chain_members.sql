SELECT s.evolution_chain_id, count(*) AS member_count, list(s.id ORDER BY s.id) AS members,
       count(*) FILTER (s.evolves_from_species_id IS NULL) AS root_count,
       count(s.evolves_from_species_id) FILTER (p.id IS NULL) AS outside_parents,
       count(s.evolves_from_species_id) > count(DISTINCT s.evolves_from_species_id) AS branches
FROM first_species s
LEFT JOIN first_species p
       ON p.id = s.evolves_from_species_id AND p.evolution_chain_id = s.evolution_chain_id
WHERE s.evolution_chain_id IS NOT NULL
GROUP BY s.evolution_chain_id
