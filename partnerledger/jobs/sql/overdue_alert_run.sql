WITH recent AS (FROM notifications WHERE created_at > '2025-06-14')
SELECT 'verification_overdue' AS notification_type, partner_id AS related_partner_id,
       NULL::BIGINT AS related_invoice_id, 'Verification Form Overdue' AS title,
       partner_name || ' has not submitted their verification form (3+ days overdue)' AS message
FROM partners
WHERE partner_id IN (SELECT partner_id FROM verification_forms WHERE status = 'sent' AND sent_date < '2025-06-12')
  AND NOT EXISTS (FROM recent WHERE notification_type = 'verification_overdue' AND related_partner_id = partner_id)
UNION ALL
SELECT 'payment_overdue', partner_id, invoice_id, 'Payment Overdue',
       partner_name || ' has an overdue payment of $' || amount || ' (Invoice #' || invoice_id || ')'
FROM invoices JOIN partners USING (partner_id)
WHERE status IN ('pending', 'sent') AND due_date < '2025-06-08'
  AND NOT EXISTS (FROM recent WHERE notification_type = 'payment_overdue' AND related_invoice_id = invoice_id)
