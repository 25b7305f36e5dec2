SELECT invoice_id, partner_id, amount, if(paid_at IS NULL, status, 'paid') AS status,
       coalesce(paid_at, paid_date) AS paid_date, paid_at IS NOT NULL AS has_payment
FROM invoices LEFT JOIN (
    SELECT external_invoice_id, max(received_at) AS paid_at
    FROM ({{plans/provider_events}}) WHERE event_type = 'INVOICING.INVOICE.PAID' GROUP BY 1
) USING (external_invoice_id)
