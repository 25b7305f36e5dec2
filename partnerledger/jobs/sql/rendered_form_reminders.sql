WITH pairs AS (
    SELECT *, date_trunc('month', report_month) + INTERVAL 1 MONTH + INTERVAL 14 DAY AS deadline,
           partner_name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                       .replace('"', '&#34;').replace('''', '&#39;') AS safe_name,
           list_transform([subject, html_body], lambda text: regexp_replace(text, '<%= *(\w+) *%>', '<%=\1%>', 'g')
               .replace('<%=partnerName%>', safe_name).replace('<%=reportMonth%>', strftime(report_month, '%B %Y'))
               .replace('<%=verificationUrl%>', 'https://partners.example.org/verify/' || url_encode(unique_token))
               .replace('<%=deadline%>', strftime(deadline, '%B %-d, %Y'))) AS filled
    FROM verification_forms
    JOIN partners USING (partner_id)
    JOIN email_templates ON DATE '2025-06-15' - sent_date::DATE > coalesce(send_delay_days, 0)
    WHERE status IN ('sent', 'overdue') AND send_trigger = 'verification_overdue'
)
SELECT form_id, partner_id, template_key, partner_email AS recipient_email,
       CASE WHEN is_active IS NOT TRUE THEN 'inactive'
            WHEN regexp_matches(filled[1] || ' ' || filled[2], '<%=\w+%>') THEN 'unknown_variable'
            ELSE 'rendered' END AS outcome,
       if(outcome = 'rendered', filled[1], NULL) AS subject, if(outcome = 'rendered', filled[2], NULL) AS html
FROM pairs
