WITH searched AS (
    SELECT i.*, partner_name, contains(lower(partner_name), 'vel') AS partner_match,
           EXISTS (FROM bookings b WHERE b.booking_id = i.booking_id AND contains(lower(guest_name), 'vel'))
           OR EXISTS (FROM invoice_line_items l
                      WHERE l.invoice_id = i.invoice_id AND contains(lower(guest_name), 'vel')) AS guest_match
    FROM invoices i JOIN partners USING (partner_id)
),
offered AS (SELECT *, unnest(['all', 'pending', 'sent', 'paid', 'overdue']) AS filter_name FROM searched)
SELECT filter_name, invoice_id, partner_name, amount, partner_match, guest_match
FROM offered
WHERE (partner_match OR guest_match)
  AND CASE filter_name WHEN 'all' THEN true
                       WHEN 'overdue' THEN status IN ('pending', 'sent') AND due_date < '2025-06-15'
                       ELSE status = filter_name END
