SELECT CASE WHEN partner_id IS NULL THEN if(service_month IS NULL, 'total', 'month')
            ELSE if(service_month IS NULL, 'partner', 'partner_month') END AS grain,
       partner_id, service_month, count(*) AS booking_count,
       sum(expected_net_revenue)::DECIMAL(20,2) AS expected_revenue,
       sum(final_net_revenue)::DECIMAL(20,2) AS final_revenue,
       sum(final_net_revenue - expected_net_revenue)::DECIMAL(20,2) AS revenue_change,
       count(*) FILTER (final_net_revenue < expected_net_revenue) AS lowered_count,
       count(*) FILTER (final_net_revenue > expected_net_revenue) AS raised_count
FROM (SELECT *, date_trunc('month', service_date)::DATE AS service_month FROM bookings)
WHERE status = 'completed' AND final_net_revenue IS NOT NULL
GROUP BY CUBE (partner_id, service_month)
HAVING count(*) > 0
