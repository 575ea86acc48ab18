SELECT form_id, slot, ability_id, is_hidden <> 0 AS is_hidden
FROM first_form_abilities
WHERE is_hidden IS NOT NULL AND form_id IN (SELECT id FROM first_forms)
  AND (ability_id IS NULL OR ability_id IN (SELECT id FROM first_abilities))
