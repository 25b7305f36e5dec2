SELECT * FROM (
    SELECT partner_id, 'partner' AS section, partner_id AS entry_id, 1::BIGINT AS sort_position,
           1::BIGINT AS section_size, partner_name AS label, created_at::DATE AS entry_date,
           coalesce(commission_type, 'percentage') AS state, flat_rate_amount AS amount
    FROM partners
    UNION ALL
    SELECT partner_id, 'booking', booking_id,
           row_number() OVER (PARTITION BY partner_id ORDER BY service_date DESC, booking_id DESC),
           count(*) OVER (PARTITION BY partner_id), guest_name, service_date, status,
           coalesce(nullif(final_net_revenue, 0), expected_net_revenue)
    FROM bookings
    UNION ALL
    SELECT partner_id, 'invoice', invoice_id,
           row_number() OVER (PARTITION BY partner_id ORDER BY created_at DESC NULLS FIRST, invoice_id DESC),
           count(*) OVER (PARTITION BY partner_id), '#' || invoice_id, created_at::DATE, status, amount
    FROM invoices
) SEMI JOIN partners USING (partner_id)
