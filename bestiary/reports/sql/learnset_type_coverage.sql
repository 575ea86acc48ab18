SELECT form_id, version_group_id, count(DISTINCT m.id) AS damaging_moves,
       count(DISTINCT t.id) AS attack_types, count(DISTINCT target_type_id) AS covered_types
FROM entries
LEFT JOIN first_moves m ON m.id = move_id AND m.damage_class_id IN (2, 3)
LEFT JOIN first_types t ON t.id = m.type_id
LEFT JOIN first_efficacy ON damage_type_id = t.id AND damage_factor > 100
GROUP BY ALL
