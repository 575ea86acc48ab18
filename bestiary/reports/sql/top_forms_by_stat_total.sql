SELECT (row_number() OVER (ORDER BY base_stat_total DESC NULLS FIRST, id))::INTEGER AS position,
       id, name, type1, type2, base_stat_total
FROM overview
QUALIFY position <= 10
