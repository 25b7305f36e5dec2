SELECT partner_id, partner_name, count(*) AS overdue_count, sum(amount)::DECIMAL(20,2) AS overdue_amount,
       max(age)::INT AS oldest_days,
       sum(if(age BETWEEN 8 AND 30, amount, 0))::DECIMAL(20,2) AS amount_8_30,
       sum(if(age BETWEEN 31 AND 60, amount, 0))::DECIMAL(20,2) AS amount_31_60,
       sum(if(age BETWEEN 61 AND 90, amount, 0))::DECIMAL(20,2) AS amount_61_90,
       sum(if(age > 90, amount, 0))::DECIMAL(20,2) AS amount_over_90
FROM (SELECT *, DATE '2025-06-15' - due_date AS age FROM invoices) JOIN partners USING (partner_id)
WHERE status IN ('pending', 'sent') AND age > 7
GROUP BY ALL
