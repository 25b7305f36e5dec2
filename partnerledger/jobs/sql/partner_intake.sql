WITH checked AS (
    SELECT *, coalesce(rate_text NOT SIMILAR TO '(-?0+(\.0+)?)?', false) AS has_rate,
           coalesce(flat_text NOT SIMILAR TO '(-?0+(\.0+)?)?', false) AS has_flat,
           CASE WHEN coalesce(name, '') = '' OR coalesce(email, '') = '' THEN 'missing_field'
                WHEN length(name) > 255 OR length(email) > 255 OR kind NOT IN ('', 'percentage', 'flat_rate')
                     OR has_rate AND rate IS NULL OR has_flat AND flat IS NULL THEN 'invalid_value' END AS fault
    FROM ({{jobs/partner_requests}}) WHERE route = 'partner_create'
),
decided AS (
    SELECT *, coalesce(fault, if(email IN (SELECT partner_email FROM partners)
                                 OR row_number() OVER (PARTITION BY email, fault ORDER BY received_at, request_id) > 1,
                                 'duplicate_email', NULL)) AS reason
    FROM checked
)
SELECT request_id, reason, name AS partner_name, email AS partner_email, nullif(contact, '') AS contact_info,
       if(has_rate, rate, 15)::DECIMAL(5,2) AS commission_rate,
       coalesce(nullif(kind, ''), 'percentage') AS commission_type, if(has_flat, flat, NULL) AS flat_rate_amount
FROM decided WHERE reason IS NULL
UNION ALL BY NAME
SELECT request_id, reason FROM decided WHERE reason IS NOT NULL
