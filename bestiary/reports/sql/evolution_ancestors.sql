SELECT species_id, ancestor_id, distance FROM lineages WHERE distance > 0
