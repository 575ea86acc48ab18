SELECT id, identifier FROM first_egg_groups WHERE identifier IS NOT NULL
