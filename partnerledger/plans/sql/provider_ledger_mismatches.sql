WITH provider AS (
    SELECT external_invoice_id, count(DISTINCT event_id) AS payments,
           max(try_cast(paid_text AS DECIMAL(10,2))) FILTER (paid_text SIMILAR TO '-?\d+(\.\d+)?') AS provider_amount
    FROM ({{plans/provider_events}}) WHERE event_type = 'INVOICING.INVOICE.PAID' GROUP BY 1
),
ours AS (
    SELECT external_invoice_id, count(*) AS bills, sum(amount)::DECIMAL(20,2) AS invoice_amount,
           any_value(status) AS status, any_value(paid_date) AS paid_date
    FROM invoices GROUP BY 1
)
SELECT external_invoice_id,
       CASE WHEN bills IS NULL THEN 'unknown_invoice'
            WHEN bills > 1 THEN 'shared_id'
            WHEN payments IS NULL AND status = 'paid' AND paid_date >= '2024-07-01' THEN 'no_payment_event'
            WHEN payments > 0 AND status IS DISTINCT FROM 'paid' THEN 'not_marked_paid'
            WHEN payments > 1 THEN 'paid_twice'
            WHEN provider_amount <> invoice_amount THEN 'amount_differs' END AS finding,
       coalesce(payments, 0) AS payment_count, provider_amount, coalesce(bills, 0) AS invoice_count, invoice_amount
FROM provider FULL JOIN ours USING (external_invoice_id)
WHERE external_invoice_id IS NOT NULL AND finding IS NOT NULL
