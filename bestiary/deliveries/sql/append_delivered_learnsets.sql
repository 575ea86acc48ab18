SELECT * FROM (
    SELECT longs[1] AS form_id, ints[2] AS version_group_id, longs[3] AS move_id,
           m.identifier AS learn_method, coalesce(ints[5], 0) AS level, file_no
    FROM accepted_records r JOIN first_methods m ON m.id = longs[4]
    WHERE r.file_name = 'learnsets' AND ints[2] IS NOT NULL AND m.identifier IS NOT NULL
      AND longs[1] IN (SELECT id FROM first_forms) AND longs[3] IN (SELECT id FROM first_moves)
    QUALIFY row_number() OVER (
        PARTITION BY longs[1], ints[2], longs[3], m.identifier ORDER BY file_no, record_no) = 1
)
ANTI JOIN entries USING (form_id, version_group_id, move_id, learn_method)
