SELECT p.partner_id, p.partner_name, partner_email, f.status AS verification_status, f.sent_date AS last_report_sent,
       f.submitted_date AS last_report_submitted, f.overdue IS TRUE AS verification_overdue, b.*, i.*,
       round(if(commission_type = 'flat_rate', completed_bookings * coalesce(flat_rate_amount, 0),
                total_revenue * coalesce(commission_rate, 15) * 0.01), 2)::DECIMAL(20,2) AS total_owed
FROM partners p LEFT JOIN ({{plans/latest_verification_forms}}) f ON f.partner_id = p.partner_id,
LATERAL (
    SELECT count(*) FILTER (status = 'scheduled' AND service_date > '2025-06-15') AS upcoming_bookings,
           count(*) FILTER (status = 'scheduled' AND service_date <= '2025-06-15') AS needs_verification,
           count(*) FILTER (status = 'completed') AS completed_bookings,
           (sum(final_net_revenue) FILTER (status = 'completed'))::DECIMAL(20,2) AS total_revenue
    FROM bookings WHERE partner_id = p.partner_id
) b,
LATERAL (
    SELECT count(*) FILTER (status IN ('pending', 'sent')) AS outstanding_invoices,
           count(*) FILTER (status IN ('pending', 'sent') AND due_date < '2025-06-08') AS overdue_invoices,
           (sum(amount) FILTER (status IN ('pending', 'sent') AND due_date < '2025-06-08'))::DECIMAL(20,2)
               AS overdue_amount,
           (sum(amount) FILTER (status = 'paid'))::DECIMAL(20,2) AS total_commission_paid
    FROM invoices WHERE partner_id = p.partner_id
) i
