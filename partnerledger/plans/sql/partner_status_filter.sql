WITH hits AS (
    SELECT * FROM ({{jobs/partner_status_overview}})
    WHERE contains(lower(partner_name), 'lo') OR contains(lower(partner_email), 'lo')
)
SELECT filter_name, partner_id, partner_name, partner_email
FROM (
    SELECT 'all' AS filter_name, * FROM hits
    UNION ALL SELECT 'verification_overdue', * FROM hits WHERE verification_overdue
    UNION ALL SELECT 'payment_overdue', * FROM hits WHERE overdue_invoices > 0
    UNION ALL SELECT 'all_paid_up', * FROM hits WHERE outstanding_invoices = 0
    UNION ALL SELECT 'needs_verification', * FROM hits WHERE needs_verification > 0
)
