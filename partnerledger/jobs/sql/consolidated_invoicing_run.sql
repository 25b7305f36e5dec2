WITH bills AS (
    SELECT partner_id, count(*) AS eligible_count,
           CASE WHEN partner_id IN (SELECT partner_id FROM invoices WHERE billing_cycle = '2025-07-01') THEN 'exists'
                WHEN count(final_net_revenue) < count(*) THEN 'failed' ELSE 'created' END AS outcome,
           round(sum(commission), 2) AS rounded_once, sum(round(commission, 2)) AS rounded_each
    FROM (
        SELECT *, if(flat, flat_rate_amount, final_net_revenue * rate * 0.01) AS commission
        FROM bookings JOIN ({{plans/partner_terms}}) USING (partner_id)
        WHERE status = 'completed' AND invoiced = false AND service_date <= '2025-05-16'
    )
    GROUP BY partner_id
)
SELECT partner_id, DATE '2025-07-01' AS billing_cycle, outcome, eligible_count,
       if(outcome = 'created', rounded_once, NULL)::DECIMAL(20,2) AS amount,
       if(outcome = 'created', rounded_each, NULL)::DECIMAL(20,2) AS lines_total,
       if(outcome = 'created', DATE '2025-06-18', NULL) AS due_date
FROM bills
