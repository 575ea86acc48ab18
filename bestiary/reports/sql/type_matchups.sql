SELECT form_id, attack_type_id, damage_percent FROM matchups
