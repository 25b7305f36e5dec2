-- Requests with the booking fields of their bodies, as posted (_text) and typed. A zero amount counts as not given.
SELECT *, doc ->> 'guest_name' AS guest, doc ->> 'service_date' AS day_text, doc ->> 'status' AS state,
       nullif(regexp_replace(doc ->> 'expected_net_revenue', '^-?0+(\.0+)?$', ''), '') AS expected_text,
       nullif(regexp_replace(doc ->> 'final_net_revenue', '^-?0+(\.0+)?$', ''), '') AS final_text,
       if(day_text SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(day_text AS DATE), NULL) AS stay_day,
       if(expected_text SIMILAR TO '-?\d+(\.\d+)?', try_cast(expected_text AS DECIMAL(10,2)), NULL) AS expected,
       if(final_text SIMILAR TO '-?\d+(\.\d+)?', try_cast(final_text AS DECIMAL(10,2)), NULL) AS confirmed,
       length(guest) > 255 OR stay_day IS NULL OR expected IS NULL AS bad_stay,
       final_text IS NOT NULL AND confirmed IS NULL
           OR coalesce(state NOT IN ('scheduled', 'completed', 'canceled', 'rescheduled'), false) AS bad_outcome
FROM ({{jobs/distinct_requests}})
