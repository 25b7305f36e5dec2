WITH entries AS (
    SELECT request_id, entry.id AS place, entry.value ->> '$' AS answer,
           regexp_extract(entry.key, '^(status|final_revenue|rescheduled_date|notes)_(0|[1-9][0-9]*)$',
                          ['field', 'booking']) AS name
    FROM ({{jobs/distinct_requests}}), json_each(doc) entry
    WHERE route = 'form_submit'
),
answers AS (
    SELECT request_id, try_cast(name.booking AS BIGINT) AS booking_id,
           last(answer ORDER BY place) FILTER (name.field = 'status') AS verdict,
           last(answer ORDER BY place) FILTER (name.field = 'final_revenue') AS revenue,
           last(answer ORDER BY place) FILTER (name.field = 'rescheduled_date') AS new_day,
           last(answer ORDER BY place) FILTER (name.field = 'notes') AS remark
    FROM entries GROUP BY ALL
)
SELECT request_id, booking_id, nullif(verdict, '') AS status,
       if(revenue SIMILAR TO '-?\d+(\.\d+)?', try_cast(revenue AS DECIMAL(10,2)), NULL) AS final_revenue,
       if(new_day SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(new_day AS DATE), NULL) AS rescheduled_date,
       nullif(remark, '') AS notes,
       coalesce(verdict IN ('completed', 'canceled', 'rescheduled'), false) AS actionable
FROM answers
WHERE booking_id IS NOT NULL
