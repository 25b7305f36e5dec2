WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '1970-01-10 10:00', TIMESTAMP '2025-06-10 10:00', INTERVAL 1 MONTH))
               AS run_at
),
replayed AS (
    SELECT partner_id, (date_trunc('month', run_at) + INTERVAL 1 MONTH)::DATE AS billing_cycle, count(*) AS lines,
           round(sum(if(flat, flat_rate_amount, final_net_revenue * rate * 0.01)), 2) AS commission
    FROM (
        SELECT *, greatest((service_date + 30)::TIMESTAMP, verification_date) AS ready_at
        FROM bookings JOIN ({{plans/partner_terms}}) USING (partner_id)
        WHERE status = 'completed' AND final_net_revenue IS NOT NULL
    ) ASOF JOIN runs ON ready_at <= run_at
    GROUP BY ALL
),
invoiced AS (
    SELECT partner_id, billing_cycle, sum(amount) AS amount
    FROM invoices SEMI JOIN partners USING (partner_id) WHERE billing_cycle IS NOT NULL GROUP BY ALL
)
SELECT partner_id, billing_cycle, coalesce(lines, 0) AS line_count,
       coalesce(commission, 0)::DECIMAL(20,2) AS replayed_amount, coalesce(amount, 0)::DECIMAL(20,2) AS stored_amount
FROM replayed FULL JOIN invoiced USING (partner_id, billing_cycle)
