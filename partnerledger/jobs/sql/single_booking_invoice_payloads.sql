SELECT invoice_id, 'INV-' || invoice_id AS invoice_number, partner_name AS recipient_name,
       partner_email AS recipient_email, due_date,
       '15% commission for completed retreat' || chr(10) || 'Guest: ' || guest_name || chr(10)
           || 'Retreat Date: ' || service_date || chr(10) || 'Net Revenue: $' || final_net_revenue AS description,
       amount::VARCHAR AS total
FROM invoices JOIN partners USING (partner_id) JOIN bookings USING (booking_id)
