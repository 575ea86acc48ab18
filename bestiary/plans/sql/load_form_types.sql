SELECT form_id, slot, type_id
FROM first_form_types
WHERE slot IN (1, 2) AND form_id IN (SELECT id FROM first_forms)
  AND (type_id IS NULL OR type_id IN (SELECT id FROM first_types))
