-- Each file is cut at the line breaks outside quotes, and each record then judged as a whole.
WITH pieces AS (
    SELECT upload_id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (SELECT upload_id, regexp_extract_all(file_data, '(?:[^"\n]|"[^"]*"?)*\n?') AS found FROM traffic_uploads)
),
placed AS (
    SELECT upload_id, piece, len(string_split(piece, chr(10))) - 1 AS breaks,
           (sum(breaks) OVER (PARTITION BY upload_id ORDER BY place) - breaks + 1)::BIGINT AS line_number,
           '(?:\s*"(?:[^"]|"")*"\s*|[^",]*)' AS field
    FROM pieces
),
records AS (
    SELECT upload_id, line_number, row_number() OVER (PARTITION BY upload_id ORDER BY line_number) - 1 AS record_number,
           CASE WHEN regexp_full_match(piece || ',', '(?:' || field || ',)+') THEN NULL
                WHEN regexp_full_match(piece || '",', '(?:' || field || ',)+') THEN 'open_quote'
                ELSE 'misplaced_quote' END AS quoting,
           regexp_extract_all(piece || ',', '(' || field || '),', 1) AS cells
    FROM placed WHERE regexp_matches(piece, '\S')
),
files AS (
    SELECT upload_id, filename, first(cells) FILTER (record_number = 0) AS header, min(line_number) AS header_line,
           min(record_number) FILTER (quoting IS NOT NULL) AS lost_at, count(record_number) AS height
    FROM traffic_uploads LEFT JOIN records USING (upload_id) GROUP BY ALL
)
SELECT upload_id, filename, line_number, record_number, coalesce(quoting, 'uneven_fields') AS fault,
       if(quoting IS NULL, len(cells) || ' instead of ' || len(header), NULL) AS detail
FROM records JOIN files USING (upload_id)
WHERE record_number = lost_at OR len(cells) <> len(header) AND record_number < coalesce(lost_at, height)
UNION ALL
SELECT upload_id, filename, header_line, 0, 'missing_column', name
FROM files, unnest(['partner_email', 'traffic_delivered', 'warm_leads_sent']) required(name)
WHERE height > 0 AND lost_at IS DISTINCT FROM 0
  AND NOT list_bool_or([regexp_full_match(cell, '\s*(' || name || '|"' || name || '")\s*') FOR cell IN header])
UNION ALL
SELECT upload_id, filename, NULL, NULL, 'no_records', NULL FROM files WHERE height < 2 AND lost_at IS NULL
