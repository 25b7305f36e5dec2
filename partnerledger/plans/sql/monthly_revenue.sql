SELECT strftime(service_date, '%Y-%m') AS service_month, count(*) AS booking_count,
       sum(final_net_revenue)::DECIMAL(20,2) AS total_revenue,
       round(sum(final_net_revenue) * 0.15, 2)::DECIMAL(20,2) AS commission_revenue
FROM bookings
WHERE status = 'completed' AND service_date >= '2024-06-15'
GROUP BY 1
