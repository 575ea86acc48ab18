SELECT count(*) AS form_count, count(front_default) AS with_front,
       count(front_shiny) AS with_shiny, count(back_default) AS with_back,
       coalesce(sum(list_sum([octet_length(front_default), octet_length(front_shiny),
                              octet_length(back_default)])), 0)::BIGINT AS total_bytes
FROM pictures
