SELECT id, identifier, species_id, height, weight, n['base_experience']::INTEGER AS base_experience,
       sort_order, is_default <> 0 AS is_default
FROM typed_forms
WHERE identifier IS NOT NULL AND is_default IS NOT NULL AND malformed IS NOT TRUE
  AND (species_id IS NULL OR species_id IN (SELECT id FROM first_species))
