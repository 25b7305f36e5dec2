SELECT partner_id, partner_name, partner_email, b.*, i.*
FROM partners p,
LATERAL (
    SELECT count(*) FILTER (status = 'scheduled' AND service_date > '2025-06-15') AS upcoming_bookings,
           count(*) FILTER (status = 'completed') AS completed_bookings,
           count(*) FILTER (status = 'canceled') AS canceled_bookings,
           (sum(final_net_revenue) FILTER (status = 'completed'))::DECIMAL(20,2) AS total_revenue
    FROM bookings WHERE partner_id = p.partner_id
) b,
LATERAL (
    SELECT count(*) FILTER (status = 'paid') AS paid_invoices,
           (sum(amount) FILTER (status = 'paid'))::DECIMAL(20,2) AS total_commission_paid,
           count(*) FILTER (status IN ('pending', 'sent')) AS outstanding_invoices,
           (sum(amount) FILTER (status IN ('pending', 'sent')))::DECIMAL(20,2) AS outstanding_commission
    FROM invoices WHERE partner_id = p.partner_id
) i
