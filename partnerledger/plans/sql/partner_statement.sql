WITH taken AS (
    FROM invoices SEMI JOIN partners USING (partner_id)
    WHERE status IN ('pending', 'sent', 'paid') AND created_at IS NOT NULL
),
entries AS (
    SELECT invoice_id, 'charge' AS entry_kind, partner_id, created_at AS entry_time, amount AS entry_amount FROM taken
    UNION ALL
    SELECT invoice_id, 'payment', partner_id, coalesce(paid_date, created_at), -amount FROM taken WHERE status = 'paid'
)
SELECT invoice_id, entry_kind, partner_id, row_number() OVER account AS entry_number, entry_time, entry_amount,
       (sum(entry_amount) OVER account)::DECIMAL(20,2) AS balance
FROM entries
WINDOW account AS (PARTITION BY partner_id ORDER BY entry_time, entry_kind, invoice_id)
