WITH charges AS ({{plans/charges}})
SELECT b.booking_id, i.invoice_id, b.partner_id, partner_name, guest_name, service_date, billed_via, billed_amount,
       i.amount AS invoice_amount, i.status AS invoice_status, due_date, paid_date
FROM bookings b
JOIN partners p ON p.partner_id = b.partner_id
JOIN charges c ON c.booking_id = b.booking_id
JOIN invoices i ON i.invoice_id = c.invoice_id
WHERE b.status = 'completed'
