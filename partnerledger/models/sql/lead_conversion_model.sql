WITH observations AS (
    SELECT partner_id, report_month, warm_leads_sent AS x,
           (SELECT count(*) FROM bookings b
            WHERE b.partner_id = t.partner_id
              AND date_trunc('month', reported_date) = date_trunc('month', t.report_month)) AS y
    FROM monthly_traffic_reports t WHERE warm_leads_sent IS NOT NULL
),
lines AS (
    SELECT partner_id, count(*) AS n,
           (n * sum(x * y) - sum(x) * sum(y)) / (n * sum(x::BIGINT * x) - sum(x) * sum(x)) AS b,
           avg(y) - b * avg(x) AS a
    FROM observations WHERE report_month < '2025-01-01'
    GROUP BY 1 HAVING count(*) >= 6 AND count(DISTINCT x) > 1
)
SELECT partner_id, report_month, n AS training_months, if(abs(a) < 1e-9, 0, a) AS intercept,
       if(abs(b) < 1e-9, 0, b) AS slope, x AS warm_leads_sent, y AS reported_bookings,
       if(abs(a + b * x) < 1e-9, 0, a + b * x) AS predicted_bookings
FROM observations JOIN lines USING (partner_id)
WHERE report_month >= '2025-01-01'
