-- The records of the uploads, read field by field. A refused file gives one row without a record.
WITH files AS (
    SELECT *, coalesce(file_data, '') || chr(10) AS content,
           regexp_extract_all(content, '[ \t\r]*"(?:[^"]|"")*"[ \t\r]*[,\n]|[^",\n]*[,\n]') AS tokens
    FROM traffic_uploads
),
fields AS (
    SELECT upload_id, place, trim(token[:-2], ' ' || chr(9) || chr(13)) AS field,
           count(*) FILTER (token[-1] = chr(10))
               OVER (PARTITION BY upload_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM (SELECT upload_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM files)
),
lines AS (
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line) - 1 AS record_number,
           list(if(field[1] = '"', replace(field[2:-2], '""', '"'), field) ORDER BY place) AS cells
    FROM fields GROUP BY upload_id, line HAVING count(*) > 1 OR max(field) <> ''
),
shapes AS (
    SELECT upload_id, arg_min(cells, record_number) AS header, count(DISTINCT len(cells)) AS widths, count(*) AS height
    FROM lines GROUP BY 1
),
checked AS (
    SELECT upload_id, filename, report_month, uploaded_at, header,
           CASE WHEN array_to_string(tokens, '') <> content OR widths > 1 THEN 'malformed'
                WHEN height > 1 AND list_has_all(header, ['partner_email', 'traffic_delivered', 'warm_leads_sent'])
                    THEN 'imported'
                ELSE 'missing_columns' END AS outcome
    FROM files LEFT JOIN shapes USING (upload_id)
),
records AS (
    SELECT j.* EXCLUDE (header), record_number, cells[list_position(header, 'partner_email')] AS partner_email,
           regexp_extract(cells[list_position(header, 'traffic_delivered')], '^\s*([+-]?\d+)', 1) AS visitors_text,
           regexp_extract(cells[list_position(header, 'warm_leads_sent')], '^\s*([+-]?\d+)', 1) AS leads_text
    FROM checked j
    LEFT JOIN (FROM lines WHERE record_number > 0) l ON l.upload_id = if(outcome = 'imported', j.upload_id, NULL)
)
SELECT records.*, partner_id, if(visitors_text = '', 0, try_cast(visitors_text AS INT)) AS visitors,
       if(leads_text = '', 0, try_cast(leads_text AS INT)) AS leads,
       partner_id IS NOT NULL AND visitors IS NOT NULL AND leads IS NOT NULL AS usable
FROM records LEFT JOIN partners USING (partner_email)
