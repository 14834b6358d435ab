-- Every report's label before and after its latest valid verdict.
WITH standing AS (
    SELECT * FROM inspections
    WHERE verdict IN ('ok', 'fraud')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY inspected_at DESC, inspection_id DESC) = 1
)
SELECT row_id, insp AS old_insp, coalesce(verdict, insp) AS insp, inspection_id
FROM reports LEFT JOIN standing USING (row_id)
