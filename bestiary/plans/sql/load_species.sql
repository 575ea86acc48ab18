SELECT id, identifier, generation_id, evolves_from_species_id, evolution_chain_id,
       color, shape, habitat, gender_rate, capture_rate, base_happiness,
       is_baby <> 0 AS is_baby, hatch_counter,
       has_gender_differences <> 0 AS has_gender_differences, growth_rate,
       forms_switchable <> 0 AS forms_switchable, is_legendary <> 0 AS is_legendary,
       is_mythical <> 0 AS is_mythical, sort_order, n['conquest_order']::INTEGER AS conquest_order
FROM named_species
WHERE identifier IS NOT NULL AND malformed IS NOT TRUE
  AND list_count([is_baby, has_gender_differences, forms_switchable, is_legendary, is_mythical]) = 5
  AND (generation_id IS NULL OR generation_id IN (SELECT id FROM first_generations))
  AND (evolves_from_species_id IS NULL OR evolves_from_species_id IN (SELECT id FROM first_species))
