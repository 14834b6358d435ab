-- The cells of all accepted lines of the wide CSV files.
WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines,
           string_split(lines[1], ',') AS header, header[2:] AS names
    FROM series_files
),
split AS (
    SELECT file_id, names, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS cells
    FROM files
    WHERE header[1] = 'Year' AND NOT list_contains(names, '') AND list_unique(names) = len(names)
),
accepted AS (
    SELECT *, try_cast(cells[1] AS INT) AS yr
    FROM split
    WHERE line_no > 1 AND len(cells) = len(names) + 1 AND regexp_full_match(cells[1], '[0-9]{1,4}')
    QUALIFY row_number() OVER (PARTITION BY file_id, yr ORDER BY line_no DESC) = 1
),
long AS (
    SELECT file_id, unnest(names) AS series, yr, generate_subscripts(names, 1)::INT AS column_no,
           unnest(cells[2:]) AS cell
    FROM accepted
)
SELECT file_id, series, yr, column_no,
       if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(cell AS DOUBLE)),
          try_cast(cell AS DOUBLE), NULL) AS reading
FROM long
