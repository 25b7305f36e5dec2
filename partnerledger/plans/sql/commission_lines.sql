SELECT booking_id, partner_id, guest_name, service_date, final_net_revenue AS revenue,
       if(flat, 'flat_rate', 'percentage') AS commission_type,
       if(flat, NULL, rate)::DECIMAL(5,2) AS commission_rate,
       if(flat, p.flat_rate_amount, NULL) AS flat_rate_amount,
       round(if(flat, p.flat_rate_amount, final_net_revenue * rate * 0.01), 2)::DECIMAL(12,2) AS line_item_amount
FROM bookings JOIN ({{plans/partner_terms}}) p USING (partner_id)
WHERE status = 'completed' AND invoiced = false AND service_date <= '2025-05-16'
