SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS row_count,
       count(DISTINCT line_no) AS line_count,
       count(DISTINCT line_no) FILTER (line_no NOT IN (SELECT line_no FROM usable_lines))
           AS unusable_lines
FROM learnsets GROUP BY hour_start
