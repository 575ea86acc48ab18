SELECT form_id, front_default, front_shiny, back_default,
       list_count([front_default, front_shiny, back_default]) = 3 AS complete, last_landed_at
FROM pictures
