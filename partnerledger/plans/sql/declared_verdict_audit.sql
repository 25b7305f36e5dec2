WITH lists AS (
    SELECT *, json_extract(if(json_valid(form_data) AND regexp_matches(form_data, '^\s*\['), form_data, '[]'), '$[*]') AS list
    FROM verification_forms WHERE status = 'submitted'
), elements AS (
    SELECT partner_id, form_id, submitted_date, unique_token, unnest(list) AS element, generate_subscripts(list, 1) AS place
    FROM lists
), declared AS (
    SELECT *, if(json_type(element, '$.id') IN ('BIGINT', 'UBIGINT'), try_cast(element ->> '$.id' AS BIGINT), NULL) AS booking_id,
           element ->> '$.status' AS declared_status, element ->> '$.final_revenue' AS revenue_text,
           element ->> '$.rescheduled_date' AS date_text,
           if(declared_status = 'completed'
                  AND (revenue_text SIMILAR TO '-?\d+(\.\d+)?' OR json_type(element, '$.final_revenue') = 'DOUBLE'),
              try_cast(revenue_text AS DECIMAL(10,2)), NULL) AS declared_revenue,
           if(declared_status = 'rescheduled' AND date_text SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(date_text AS DATE), NULL)
               AS declared_date
    FROM elements
), latest AS (
    FROM declared
    WHERE booking_id IS NOT NULL AND declared_status IN ('completed', 'canceled', 'rescheduled')
    QUALIFY row_number() OVER (
        PARTITION BY partner_id, booking_id ORDER BY submitted_date DESC NULLS LAST, unique_token DESC, place DESC) = 1
)
SELECT partner_id, booking_id, form_id,
       CASE WHEN guest_name IS NULL THEN 'booking_missing'
            WHEN status IS DISTINCT FROM declared_status THEN 'status_changed'
            WHEN status = 'completed' AND final_net_revenue IS DISTINCT FROM declared_revenue THEN 'revenue_changed'
            WHEN status = 'rescheduled' AND rescheduled_date IS DISTINCT FROM declared_date THEN 'date_changed' END AS finding,
       declared_status, declared_revenue, declared_date, status, final_net_revenue, rescheduled_date
FROM latest LEFT JOIN bookings USING (partner_id, booking_id)
WHERE finding IS NOT NULL
