WITH links AS (
    SELECT invoice_id, booking_id, status FROM invoices WHERE booking_id IS NOT NULL
    UNION
    SELECT invoice_id, l.booking_id, status FROM invoice_line_items l JOIN invoices USING (invoice_id)
),
judged AS (
    SELECT *, (SELECT count(*) FROM links WHERE invoice_id = i.invoice_id) AS booking_count,
           CASE WHEN partner_id NOT IN (SELECT partner_id FROM partners) THEN 'unknown_partner'
                WHEN invoice_id NOT IN (SELECT invoice_id FROM links) THEN 'no_bookings'
                WHEN invoice_id IN (SELECT own.invoice_id FROM links own JOIN links other USING (booking_id)
                                    WHERE other.status IS DISTINCT FROM 'failed' OR other.invoice_id < own.invoice_id)
                    THEN 'billed_elsewhere'
                WHEN invoice_id IN (SELECT invoice_id FROM links LEFT JOIN bookings b USING (booking_id)
                                    WHERE b.status IS DISTINCT FROM 'completed') THEN 'booking_changed'
                ELSE 'requeued' END AS outcome
    FROM invoices i WHERE status = 'failed'
)
SELECT invoice_id, partner_id, amount, booking_count, outcome, status, external_invoice_id, sent_date, due_date, updated_at
FROM judged WHERE outcome <> 'requeued'
UNION ALL
SELECT invoice_id, partner_id, amount, booking_count, outcome, 'pending', NULL, NULL, DATE '2025-06-18',
       TIMESTAMP '2025-06-15 10:00'
FROM judged WHERE outcome = 'requeued'
