SELECT s.id AS species_id, e.id AS evolution_id, p.id AS parent_id,
       s.identifier AS name, p.identifier AS parent_name, evolution_trigger,
       n['minimum_level']::INTEGER AS minimum_level,
       n['minimum_happiness']::INTEGER AS minimum_happiness, trigger_item, held_item,
       m.identifier AS known_move, t.identifier AS trade_species,
       nullif(time_of_day, '') AS time_of_day
FROM first_species s
JOIN first_species p ON p.id = s.evolves_from_species_id
LEFT JOIN named_evolutions e ON e.evolved_species_id = s.id
LEFT JOIN first_moves m ON m.id = n['known_move_id']
LEFT JOIN first_species t ON t.id = n['trade_species_id']
