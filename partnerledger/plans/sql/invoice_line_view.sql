SELECT invoice_id,
       row_number() OVER (PARTITION BY invoice_id ORDER BY service_date, booking_id, line_item_id) AS line_number,
       guest_name, service_date, revenue::DECIMAL(12,2) AS revenue, commission_type, line_item_amount,
       false AS estimated
FROM invoice_line_items SEMI JOIN invoices USING (invoice_id)
UNION ALL
SELECT invoice_id, 1, coalesce(guest_name, 'Consolidated Items'), service_date,
       round(amount / 0.15, 2)::DECIMAL(12,2), 'percentage', amount, true
FROM invoices LEFT JOIN bookings USING (booking_id)
WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_line_items)
