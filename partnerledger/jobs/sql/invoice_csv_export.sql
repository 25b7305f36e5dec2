SELECT invoice_id, i.partner_id, partner_name, partner_email, billing_cycle, amount, i.status, due_date, i.created_at,
       guest_name, if(i.booking_id IS NULL, first_day, service_date) AS service_date,
       if(i.booking_id IS NULL, lines_revenue, final_net_revenue)::DECIMAL(20,2) AS revenue,
       if(i.status IN ('pending', 'sent'), greatest(DATE '2025-06-15' - due_date, 0), 0)::INT AS days_overdue
FROM invoices i
JOIN partners USING (partner_id)
LEFT JOIN bookings b ON b.booking_id = i.booking_id
LEFT JOIN (
    SELECT invoice_id, min(service_date) AS first_day, sum(revenue) AS lines_revenue FROM invoice_line_items GROUP BY 1
) USING (invoice_id)
