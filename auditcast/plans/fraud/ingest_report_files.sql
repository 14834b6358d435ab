-- The status and typed fields of every report line below its file's header.
WITH records AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r$', '') AS record
    FROM report_lines
    WHERE line_no <> 1
),
unquoted AS (
    SELECT *, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
    ] AS texts
    FROM records
),
nulled AS (
    SELECT *, [if(t IN ('', 'NA', 'NaN', 'NULL'), NULL, t) FOR t IN texts] AS fields FROM unquoted
),
judged AS (
    SELECT *, CASE
        WHEN coalesce(record, '') = '' THEN 'blank'
        WHEN NOT regexp_full_match(record || ',', '(("([^"]|"")*"|[^",\r\n]*),){5}') THEN 'malformed'
        WHEN list_contains([
            regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND coalesce(isfinite(try_cast(t AS DOUBLE)), false)
            FOR t IN fields[3:4] IF t IS NOT NULL
        ], false) THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM nulled
)
SELECT line_id, file_name, status,
       if(status = 'ok', fields[1], NULL) AS id, if(status = 'ok', fields[2], NULL) AS prod,
       if(status = 'ok', fields[3], NULL)::DOUBLE AS quant, if(status = 'ok', fields[4], NULL)::DOUBLE AS val,
       if(status = 'ok', fields[5], NULL) AS insp
FROM judged
