SELECT species_id,
       (row_number() OVER (PARTITION BY species_id ORDER BY min(version_id)))::INTEGER AS entry_no,
       identifier AS name, flavor_text, list(version_id ORDER BY version_id) AS versions
FROM descriptions JOIN first_species ON id = species_id
GROUP BY species_id, identifier, flavor_text
