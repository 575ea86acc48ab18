SELECT id, identifier, genus FROM first_species LEFT JOIN first_genera ON species_id = id
