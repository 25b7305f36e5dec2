SELECT invoice_id, partner_id, partner_name, partner_email, billing_cycle, amount AS total_amount, status, due_date,
       sent_date, paid_date, external_invoice_id, count(line_item_id) AS line_item_count,
       string_agg(DISTINCT guest_name, ', ' ORDER BY guest_name) AS guest_names
FROM invoices JOIN partners USING (partner_id) LEFT JOIN invoice_line_items USING (invoice_id)
WHERE billing_cycle IS NOT NULL
GROUP BY ALL
