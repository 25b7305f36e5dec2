SELECT invoice_id, amount, count(line_item_id) AS line_count,
       coalesce(sum(line_item_amount), 0)::DECIMAL(20,2) AS lines_total,
       (amount - lines_total)::DECIMAL(20,2) AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN difference = 0 THEN 'equal'
            WHEN abs(difference) <= 0.005 * (line_count + 1) THEN 'rounding' ELSE 'mismatch' END AS finding
FROM invoices LEFT JOIN invoice_line_items USING (invoice_id)
WHERE billing_cycle IS NOT NULL
GROUP BY invoice_id, amount
