WITH known AS (FROM bookings JOIN ({{plans/partner_terms}}) USING (partner_id)),
decided AS (
    SELECT partner_id, (status = 'completed')::INT AS completed
    FROM known WHERE status IN ('completed', 'canceled', 'rescheduled')
),
upcoming AS (
    SELECT partner_id, date_trunc('month', service_date)::DATE AS service_month, count(*) AS booking_count,
           round(sum(if(flat, flat_rate_amount, expected_net_revenue * rate * 0.01)), 2)::DECIMAL(20,2)
               AS full_commission
    FROM known WHERE status = 'scheduled' AND service_date > '2025-06-15' GROUP BY ALL
)
SELECT *, full_commission * completion_rate AS expected_commission
FROM (
    SELECT *, coalesce((SELECT avg(completed) FROM decided WHERE partner_id = upcoming.partner_id),
                       (SELECT avg(completed) FROM decided), 1) AS completion_rate
    FROM upcoming
)
