-- Looks at all of a partner's bookings after each of its accepted submissions.
WITH states AS (
    SELECT s.partner_id, s.request_id, s.received_at, coalesce(v.status, b.status) AS status,
           if(v.status IS NULL, b.final_net_revenue, v.final_revenue) AS revenue
    FROM ({{plans/checked_submissions}}) s
    JOIN bookings b ON b.partner_id = s.partner_id
    LEFT JOIN ({{jobs/applied_verdicts}}) v
           ON v.booking_id = b.booking_id AND (v.received_at, v.request_id) <= (s.received_at, s.request_id)
    WHERE outcome = 'accepted' AND invoiced = false AND service_date <= '2025-05-16'
    QUALIFY row_number() OVER (PARTITION BY s.request_id, b.booking_id ORDER BY place DESC) = 1
)
SELECT partner_id, request_id, count(*) AS line_count,
       round(sum(if(flat, flat_rate_amount, revenue * rate * 0.01)), 2)::DECIMAL(20,2) AS amount,
       (received_at + INTERVAL 72 HOUR)::DATE AS due_date
FROM states JOIN ({{plans/partner_terms}}) USING (partner_id)
WHERE status = 'completed' AND partner_id NOT IN (SELECT partner_id FROM invoices WHERE billing_cycle = '2025-07-01')
GROUP BY partner_id, request_id, received_at
HAVING count(revenue) = count(*)
QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY received_at, request_id) = 1
