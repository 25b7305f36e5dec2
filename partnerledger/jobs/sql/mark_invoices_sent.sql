WITH confirming AS (
    SELECT r.* FROM provider_receipts r JOIN invoices i USING (invoice_id)
    WHERE i.status = 'pending' AND r.sent_date IS NOT NULL AND r.external_invoice_id <> ''
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY r.sent_date, receipt_id) = 1
)
SELECT invoice_id, i.partner_id, if(receipt_id IS NULL, 'kept', 'sent') AS effect,
       if(receipt_id IS NULL, status, 'sent') AS status,
       coalesce(r.external_invoice_id, i.external_invoice_id) AS external_invoice_id,
       coalesce(r.sent_date, i.sent_date) AS sent_date,
       if(receipt_id IS NULL, i.updated_at, TIMESTAMP '2025-06-15 10:00') AS updated_at,
       partner_email AS recipient_email,
       if(partner_email IS NULL, NULL, 'Invoice #' || invoice_id || ' - Commission Payment Due') AS subject,
       if(partner_email IS NULL, NULL,
          coalesce(nullif(payment_url, ''), 'https://pay.example/invoice/p/#' || r.external_invoice_id)) AS payment_url
FROM invoices i LEFT JOIN confirming r USING (invoice_id)
LEFT JOIN partners p ON p.partner_id = i.partner_id AND receipt_id IS NOT NULL
