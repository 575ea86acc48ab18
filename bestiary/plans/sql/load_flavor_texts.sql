SELECT species_id, version_id, flavor_text FROM descriptions
