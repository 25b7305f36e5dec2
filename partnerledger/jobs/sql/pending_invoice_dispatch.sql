SELECT invoice_id, i.partner_id, partner_email, billing_cycle,
       (SELECT count(*) FROM invoice_line_items l WHERE l.invoice_id = i.invoice_id) AS line_count, amount, due_date,
       CASE WHEN partner_email IS NULL THEN 'unknown_partner'
            WHEN invoice_id IN (SELECT invoice_id FROM invoice_line_items) OR final_net_revenue IS NOT NULL THEN 'dispatched'
            WHEN booking_id IS NULL THEN 'no_lines' ELSE 'no_revenue' END AS outcome
FROM invoices i LEFT JOIN partners USING (partner_id) LEFT JOIN bookings USING (booking_id)
WHERE i.status = 'pending'
