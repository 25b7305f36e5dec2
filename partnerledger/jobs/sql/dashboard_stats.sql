SELECT (SELECT count(*) FROM partners) AS partner_count, *
FROM (
    SELECT count(*) FILTER (status = 'scheduled' AND service_date > '2025-06-15') AS upcoming_count,
           count(*) FILTER (status = 'scheduled' AND service_date <= '2025-06-15') AS needs_verification_count,
           count(*) FILTER (status = 'completed') AS completed_count,
           count(*) FILTER (status = 'canceled') AS canceled_count,
           count(*) FILTER (status = 'rescheduled') AS rescheduled_count,
           (sum(expected_net_revenue) FILTER (status = 'scheduled' AND service_date > '2025-06-15'))::DECIMAL(20,2)
               AS upcoming_revenue,
           (sum(final_net_revenue) FILTER (status = 'completed'))::DECIMAL(20,2) AS completed_revenue
    FROM bookings
) POSITIONAL JOIN (
    SELECT count(*) FILTER (status = 'pending') AS pending_count, count(*) FILTER (status = 'sent') AS sent_count,
           count(*) FILTER (status = 'paid') AS paid_count, pending_count + sent_count AS outstanding_count,
           (sum(amount) FILTER (status = 'paid'))::DECIMAL(20,2) AS paid_amount,
           (sum(amount) FILTER (status IN ('pending', 'sent')))::DECIMAL(20,2) AS outstanding_amount
    FROM invoices
)
