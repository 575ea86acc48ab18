SELECT file_no, record_no, longs[1] AS form_id, ints[2] AS stat_id, ints[3] AS base_stat,
       ints[4] AS effort
FROM accepted_records WHERE file_name = 'form_stats'
