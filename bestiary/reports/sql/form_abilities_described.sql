SELECT s.form_id, s.slot, f.identifier AS form_name, s.ability_id, a.identifier AS ability,
       s.is_hidden <> 0 AS is_hidden, p.short_effect
FROM first_form_abilities s
JOIN first_forms f ON f.id = s.form_id
JOIN first_abilities a ON a.id = s.ability_id
LEFT JOIN first_prose p ON p.ability_id = a.id
