WITH taken AS (
    SELECT amount, date_trunc('month', created_at)::DATE AS billed_in,
           if(status = 'paid', date_trunc('month', greatest(paid_date, created_at))::DATE, NULL) AS collected_in
    FROM invoices WHERE status IN ('pending', 'sent', 'paid') AND created_at IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(billed_in), max(greatest(billed_in, collected_in)), INTERVAL 1 MONTH))::DATE
               AS ledger_month
    FROM taken
)
SELECT ledger_month,
       sum(if(billed_in < ledger_month AND (collected_in < ledger_month) IS NOT TRUE, amount, 0))::DECIMAL(20,2)
           AS opening_balance,
       sum(if(billed_in = ledger_month, amount, 0))::DECIMAL(20,2) AS billed,
       sum(if(collected_in = ledger_month, amount, 0))::DECIMAL(20,2) AS collected,
       sum(if(collected_in <= ledger_month, 0, amount))::DECIMAL(20,2) AS closing_balance,
       count(*) FILTER ((collected_in <= ledger_month) IS NOT TRUE) AS open_invoices
FROM months JOIN taken ON billed_in <= ledger_month
GROUP BY 1
