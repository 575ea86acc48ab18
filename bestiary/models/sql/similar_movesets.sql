WITH learned AS (
    SELECT form_id, move_id, count(*) OVER (PARTITION BY form_id) AS size
    FROM (SELECT DISTINCT form_id, move_id FROM entries)
)
SELECT a.form_id, b.form_id AS other_form_id, count(*) AS shared_moves,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM learned a JOIN learned b ON a.move_id = b.move_id AND a.form_id < b.form_id
GROUP BY a.form_id, b.form_id, a.size, b.size
HAVING count(*) * 5 >= (a.size + b.size - count(*)) * 4
