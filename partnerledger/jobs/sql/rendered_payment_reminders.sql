WITH pairs AS (
    SELECT *, DATE '2025-06-15' - due_date AS days,
           partner_name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                       .replace('"', '&#34;').replace('''', '&#39;') AS safe_name,
           list_transform([subject, html_body], lambda text: regexp_replace(text, '<%= *(\w+) *%>', '<%=\1%>', 'g')
               .replace('<%=partnerName%>', safe_name).replace('<%=invoiceId%>', invoice_id::VARCHAR)
               .replace('<%=amount%>', amount::VARCHAR).replace('<%=dueDate%>', due_date::VARCHAR)
               .replace('<%=daysOverdue%>', days::VARCHAR)) AS filled
    FROM invoices
    JOIN partners USING (partner_id)
    JOIN email_templates ON DATE '2025-06-15' - due_date > coalesce(send_delay_days, 0)
    WHERE status IN ('pending', 'sent') AND send_trigger = 'payment_overdue'
)
SELECT invoice_id, template_key, partner_email AS recipient_email,
       CASE WHEN is_active IS NOT TRUE THEN 'inactive'
            WHEN regexp_matches(filled[1] || ' ' || filled[2], '<%=\w+%>') THEN 'unknown_variable'
            ELSE 'rendered' END AS outcome,
       if(outcome = 'rendered', filled[1], NULL) AS subject, if(outcome = 'rendered', filled[2], NULL) AS html
FROM pairs
