SELECT species_id, egg_group_id FROM group_members
