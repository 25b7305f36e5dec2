SELECT partner_id,
       row_number() OVER (ORDER BY sum(final_net_revenue) DESC NULLS FIRST, partner_id)::INT AS sort_position,
       partner_name, count(*) AS booking_count, sum(final_net_revenue)::DECIMAL(20,2) AS total_revenue,
       round(sum(final_net_revenue) * commission_rate * 0.01, 2)::DECIMAL(20,2) AS commission_earned
FROM bookings JOIN partners USING (partner_id)
WHERE status = 'completed'
GROUP BY partner_id, partner_name, commission_rate
QUALIFY sort_position <= 10
