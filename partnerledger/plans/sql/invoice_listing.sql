SELECT invoice_id, partner_id, amount, status, due_date, created_at,
       if(status IN ('pending', 'sent'), greatest(DATE '2025-06-15' - due_date, 0), 0)::INT AS days_overdue,
       CASE WHEN days_overdue > 0 THEN 'danger' WHEN status = 'paid' THEN 'success'
            WHEN status = 'sent' THEN 'info' ELSE 'warning' END AS badge,
       row_number() OVER (ORDER BY created_at DESC NULLS FIRST, invoice_id DESC) AS sort_position
FROM invoices
