WITH answers AS (
    SELECT external_invoice_id, provider_status FROM ({{plans/provider_events}})
    WHERE provider_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY external_invoice_id ORDER BY event_time DESC, provider_status) = 1
)
SELECT invoice_id, partner_id, external_invoice_id, amount, provider_status,
       if(provider_status = 'PAID', 'paid', i.status) AS status,
       if(provider_status = 'PAID', TIMESTAMP '2025-06-15 14:00', paid_date) AS paid_date
FROM invoices i LEFT JOIN answers USING (external_invoice_id)
WHERE i.status = 'sent' AND external_invoice_id IS NOT NULL
