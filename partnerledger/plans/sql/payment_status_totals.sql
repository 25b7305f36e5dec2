SELECT status, count(*) AS invoice_count, sum(amount)::DECIMAL(20,2) AS total_amount
FROM invoices
GROUP BY status
