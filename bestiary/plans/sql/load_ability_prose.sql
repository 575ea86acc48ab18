SELECT ability_id, short_effect
FROM first_prose WHERE ability_id IN (SELECT id FROM first_abilities)
