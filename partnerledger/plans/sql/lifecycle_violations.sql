WITH stays AS (
    SELECT *,
           booking_id IN (SELECT booking_id FROM ({{plans/charges}}) WHERE status IS DISTINCT FROM 'failed') AS billed
    FROM bookings
),
checked AS (
    SELECT unnest([if(status = 'completed' AND final_net_revenue IS NULL, 'completed_without_revenue', NULL),
                   if(status = 'rescheduled' AND rescheduled_date IS NULL, 'rescheduled_without_date', NULL),
                   if(billed AND status IS DISTINCT FROM 'completed', 'billed_not_completed', NULL),
                   if(invoiced AND NOT billed, 'flagged_not_billed', NULL)]) AS rule_name,
           booking_id::VARCHAR AS row_key, 'bookings' AS table_name, partner_id
    FROM stays
    UNION ALL
    SELECT unnest([if(status = 'paid' AND paid_date IS NULL, 'paid_without_date', NULL),
                   if(status = 'sent' AND external_invoice_id IS NULL, 'sent_without_external_id', NULL)]),
           invoice_id::VARCHAR, 'invoices', partner_id
    FROM invoices
    UNION ALL
    SELECT 'submitted_without_date', unique_token, 'verification_forms', partner_id
    FROM verification_forms WHERE status = 'submitted' AND submitted_date IS NULL
)
SELECT * FROM checked WHERE rule_name IS NOT NULL
