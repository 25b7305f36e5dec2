SELECT *, CASE WHEN days_overdue > 0 THEN 'danger' WHEN status = 'paid' THEN 'success'
               WHEN status = 'sent' THEN 'info' ELSE 'warning' END AS badge
FROM ({{jobs/invoice_csv_export}})
