-- The five nearest inspected reports of every uninspected one, found by comparing all pairs.
WITH complete AS (
    SELECT * FROM coded_reports WHERE isfinite(id) AND isfinite(prod) AND isfinite(quant) AND isfinite(val)
),
pairs AS NOT MATERIALIZED (
    SELECT r.row_id, d.row_id AS neighbor_id, d.insp AS neighbor_insp,
           (r.id - d.id) ** 2 + (r.prod - d.prod) ** 2 + (r.quant - d.quant) ** 2 + (r.val - d.val) ** 2 AS squared
    FROM complete r, complete d
    WHERE r.insp = 'unkn' AND d.insp IN ('ok', 'fraud')
),
reaches AS (
    SELECT row_id, list_max(min(squared, 5)) AS reach FROM pairs GROUP BY row_id
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY squared, neighbor_id))::INT AS neighbor_no,
       neighbor_id, neighbor_insp, sqrt(squared) AS distance
FROM pairs JOIN reaches USING (row_id)
WHERE squared <= reach
QUALIFY neighbor_no <= 5
