-- One row per invoice and booking that it bills; a line item takes precedence.
SELECT invoice_id, l.booking_id, 'line_item' AS billed_via, line_item_amount AS billed_amount, status
FROM invoice_line_items l JOIN invoices USING (invoice_id)
QUALIFY row_number() OVER (PARTITION BY invoice_id, l.booking_id ORDER BY line_item_id) = 1
UNION ALL
SELECT invoice_id, booking_id, 'single', amount, status
FROM invoices ANTI JOIN invoice_line_items USING (invoice_id, booking_id)
WHERE booking_id IS NOT NULL
