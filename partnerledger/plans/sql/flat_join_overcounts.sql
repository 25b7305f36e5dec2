WITH joined AS (
    SELECT partner_id, sum(final_net_revenue) FILTER (b.status = 'completed') AS total_revenue_joined,
           sum(amount) FILTER (i.status IN ('pending', 'sent') AND due_date < '2025-06-08') AS overdue_amount_joined,
           sum(amount) FILTER (i.status = 'paid') AS commission_paid_joined,
           round(if(commission_type = 'flat_rate',
                    count(DISTINCT b.booking_id) FILTER (b.status = 'completed') * coalesce(flat_rate_amount, 0),
                    total_revenue_joined * coalesce(commission_rate, 15) * 0.01), 2)::DECIMAL(38,2) AS total_owed_joined
    FROM partners LEFT JOIN bookings b USING (partner_id) LEFT JOIN invoices i USING (partner_id)
    GROUP BY partner_id, commission_type, commission_rate, flat_rate_amount
),
through_bookings AS (
    SELECT p.partner_id, (sum(amount) FILTER (i.status = 'paid'))::DECIMAL(20,2) AS commission_paid_per_booking
    FROM partners p LEFT JOIN bookings b ON b.partner_id = p.partner_id LEFT JOIN invoices i ON i.booking_id = b.booking_id
    GROUP BY p.partner_id
)
SELECT partner_id, total_revenue, overdue_amount, total_commission_paid AS commission_paid, total_owed,
       joined.* EXCLUDE (partner_id), commission_paid_per_booking
FROM ({{jobs/partner_status_overview}}) JOIN joined USING (partner_id) JOIN through_bookings USING (partner_id)
