SELECT m.id, m.identifier, m.generation_id, type_id,
       n['power']::INTEGER AS power, n['pp']::INTEGER AS pp, n['accuracy']::INTEGER AS accuracy,
       priority, t.identifier AS target, damage_class, effect_id,
       n['effect_chance']::INTEGER AS effect_chance,
       n['contest_type_id']::INTEGER AS contest_type_id,
       n['contest_effect_id']::INTEGER AS contest_effect_id,
       n['super_contest_effect_id']::INTEGER AS super_contest_effect_id
FROM typed_moves m
LEFT JOIN first_lookups t ON t.file_name = 'move_targets' AND t.id = m.target_id
WHERE m.identifier IS NOT NULL AND priority IS NOT NULL AND malformed IS NOT TRUE
  AND (m.generation_id IS NULL OR m.generation_id IN (SELECT id FROM first_generations))
  AND (type_id IS NULL OR type_id IN (SELECT id FROM first_types))
