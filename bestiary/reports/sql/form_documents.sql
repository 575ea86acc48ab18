WITH moves_by_game AS (
    SELECT form_id, version_group_id, list(DISTINCT move_id ORDER BY move_id) AS move_ids
    FROM entries GROUP BY ALL
)
SELECT f.id AS form_id, f.identifier AS name,
       coalesce((SELECT list(type_name ORDER BY slot) FROM type_slots WHERE form_id = f.id), [])
           AS types,
       coalesce((SELECT list({'slot': slot, 'name': a.identifier, 'is_hidden': is_hidden <> 0}
                             ORDER BY slot)
                 FROM first_form_abilities s JOIN first_abilities a ON a.id = s.ability_id
                 WHERE s.form_id = f.id), []) AS abilities,
       coalesce((SELECT list(egg_group ORDER BY egg_group_id)
                 FROM group_members WHERE species_id = f.species_id), []) AS egg_groups,
       coalesce((SELECT list({'version_group_id': version_group_id, 'move_ids': move_ids}
                             ORDER BY version_group_id)
                 FROM moves_by_game WHERE form_id = f.id), []) AS games,
       (SELECT arg_max(flavor_text, version_id) FROM descriptions WHERE species_id = f.species_id)
           AS flavor_text
FROM first_forms f
