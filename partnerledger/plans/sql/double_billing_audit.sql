SELECT booking_id, count(*) AS charge_count, list(invoice_id ORDER BY invoice_id) AS invoice_ids,
       sum(billed_amount)::DECIMAL(20,2) AS total_charged,
       (sum(billed_amount) - first(billed_amount ORDER BY invoice_id))::DECIMAL(20,2) AS excess_charged,
       sum(if(status = 'paid', billed_amount, 0))::DECIMAL(20,2) AS total_paid
FROM ({{plans/charges}})
WHERE status IS DISTINCT FROM 'failed'
GROUP BY booking_id
HAVING count(*) > 1
