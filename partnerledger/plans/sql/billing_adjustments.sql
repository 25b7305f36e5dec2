SELECT line_item_id, invoice_id, l.booking_id,
       CASE WHEN b.booking_id IS NULL THEN 'booking_missing'
            WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed'
            WHEN final_net_revenue <> revenue THEN 'revenue_changed' END AS reason,
       line_item_amount AS billed_amount,
       CASE WHEN reason <> 'revenue_changed' THEN 0
            WHEN commission_type = 'flat_rate' THEN line_item_amount
            ELSE round(final_net_revenue::DECIMAL(20,2) * coalesce(commission_rate, 15) * 0.01, 2)
       END::DECIMAL(12,2) AS correct_amount,
       (correct_amount - billed_amount)::DECIMAL(12,2) AS adjustment
FROM invoice_line_items l LEFT JOIN bookings b ON b.booking_id = l.booking_id
WHERE reason IS NOT NULL
