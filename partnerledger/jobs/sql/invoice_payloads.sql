SELECT invoice_id, 'INV-' || invoice_id AS invoice_number, partner_name AS recipient_name,
       partner_email AS recipient_email, due_date,
       'Monthly commission invoice for ' || strftime(billing_cycle, '%B %Y') || chr(10)
           || count(*) || ' completed retreat' || if(count(*) > 1, 's', '') AS note,
       list({
           name: 'Retreat - ' || guest_name,
           description: 'Date: ' || strftime(service_date, '%-m/%-d/%Y') || chr(10) || 'Revenue: $' || revenue
               || chr(10) || 'Commission: '
               || if(l.commission_type = 'flat_rate', 'Flat rate: $' || coalesce(l.flat_rate_amount, 0),
                     coalesce(l.commission_rate, 15) || '% of $' || revenue),
           quantity: '1',
           value: line_item_amount::VARCHAR
       } ORDER BY service_date, l.booking_id, line_item_id) AS items,
       amount::VARCHAR AS total
FROM invoices JOIN partners USING (partner_id) JOIN invoice_line_items l USING (invoice_id)
WHERE billing_cycle IS NOT NULL
GROUP BY invoice_id, partner_name, partner_email, due_date, billing_cycle, amount
