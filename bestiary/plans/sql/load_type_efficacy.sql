SELECT damage_type_id, target_type_id, damage_factor
FROM first_efficacy WHERE damage_factor IS NOT NULL
