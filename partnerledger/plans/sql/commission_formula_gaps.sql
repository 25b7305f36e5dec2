SELECT partner_id, booking_count, revenue,
       round(if(flat, booking_count * flat_rate_amount, revenue * rate * 0.01), 2)::DECIMAL(20,2)
           AS billing_commission,
       round(if(commission_type = 'flat_rate', booking_count * coalesce(flat_rate_amount, 0), revenue * rate * 0.01),
             2)::DECIMAL(20,2) AS overview_commission,
       round(revenue * 0.15, 2)::DECIMAL(20,2) AS trend_commission,
       round(revenue * commission_rate * 0.01, 2)::DECIMAL(20,2) AS ranking_commission,
       (greatest(billing_commission, overview_commission, trend_commission, ranking_commission)
        - least(billing_commission, overview_commission, trend_commission, ranking_commission))::DECIMAL(20,2)
           AS max_gap
FROM (
    SELECT partner_id, count(*) AS booking_count, coalesce(sum(final_net_revenue), 0)::DECIMAL(20,2) AS revenue
    FROM bookings WHERE status = 'completed' GROUP BY 1
) JOIN ({{plans/partner_terms}}) USING (partner_id)
