-- The average is rounded in whole numbers, because DuckDB divides decimals as floats.
SELECT stays AS total_bookings, revenue::DECIMAL(20,2) AS total_revenue,
       round(revenue * 0.15, 2)::DECIMAL(20,2) AS total_commission,
       (sign(revenue) * (((abs(revenue) * 200)::BIGINT + stays) // greatest(2 * stays, 1)) * 0.01)::DECIMAL(20,2)
           AS avg_revenue_per_booking
FROM (
    SELECT count(*) AS stays, coalesce(sum(final_net_revenue), 0) AS revenue
    FROM bookings WHERE status = 'completed' AND service_date >= '2024-06-15'
)
