WITH requeued AS (
    SELECT invoice_id FROM ({{jobs/failed_invoice_retry_run}}) WHERE outcome = 'requeued'
),
waiting AS (
    SELECT invoice_id, partner_id, booking_id, if(status = 'pending', 1, 2) AS attempt,
           if(status = 'pending', external_invoice_id, NULL) AS external_invoice_id,
           invoice_id || if(status = 'pending', '', '/2') AS suffix,
           partner_id IN (SELECT partner_id FROM partners) AS reachable
    FROM invoices WHERE status = 'pending' OR invoice_id IN (FROM requeued)
),
confirming AS (
    SELECT r.* FROM provider_receipts r JOIN waiting w USING (invoice_id)
    WHERE r.sent_date IS NOT NULL AND r.external_invoice_id <> ''
      AND (attempt = 1 OR r.sent_date >= TIMESTAMP '2025-06-15 10:00')
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY r.sent_date, receipt_id) = 1
),
handled AS (
    SELECT w.*, r.external_invoice_id AS confirmed_id,
           confirmed_id IS NULL AND reachable
               AND (invoice_id IN (SELECT invoice_id FROM invoice_line_items) OR final_net_revenue IS NOT NULL) AS dispatched
    FROM waiting w LEFT JOIN confirming r USING (invoice_id) LEFT JOIN bookings USING (booking_id)
)
SELECT invoice_id, attempt, partner_id, if(confirmed_id IS NULL, 'pending', 'sent') AS status,
       coalesce(confirmed_id, external_invoice_id) AS external_invoice_id, NULL::TIMESTAMP AS given_up_at,
       if(dispatched, 'INV-' || suffix, NULL) AS document_key, if(dispatched, 'invoice/' || suffix, NULL) AS mail_key,
       if(confirmed_id IS NOT NULL AND reachable, 'payment_link/' || suffix, NULL) AS link_key
FROM handled
UNION ALL
SELECT invoice_id, 1, partner_id, status, external_invoice_id,
       if(invoice_id IN (FROM requeued), TIMESTAMP '2025-06-15 10:00', NULL), NULL, NULL, NULL
FROM invoices WHERE status IS DISTINCT FROM 'pending'
