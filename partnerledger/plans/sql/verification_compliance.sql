WITH runs AS (
    SELECT partner_id, count(*) AS months
    FROM (
        SELECT DISTINCT partner_id, year(report_month) * 12 + month(report_month) AS month_number,
               month_number - dense_rank() OVER (PARTITION BY partner_id ORDER BY month_number) AS run
        FROM verification_forms WHERE status IS DISTINCT FROM 'submitted'
    )
    GROUP BY partner_id, run
),
checked AS (
    SELECT *, submitted_date < date_trunc('month', report_month) + INTERVAL 1 MONTH + INTERVAL 15 DAY AS in_time
    FROM verification_forms SEMI JOIN partners USING (partner_id)
)
SELECT partner_id, count(*) AS form_count, count(*) FILTER (status = 'submitted' AND in_time) AS on_time_count,
       count(*) FILTER (status = 'submitted' AND in_time IS NOT TRUE) AS late_count,
       count(*) FILTER (status IS DISTINCT FROM 'submitted') AS unanswered_count,
       (SELECT coalesce(max(months), 0) FROM runs WHERE partner_id = checked.partner_id) AS longest_unanswered_run,
       max(submitted_date) FILTER (status = 'submitted') AS last_submitted
FROM checked
GROUP BY partner_id
