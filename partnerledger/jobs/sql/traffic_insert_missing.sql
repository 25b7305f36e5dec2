WITH candidates AS (
    SELECT partner_id, unnest(generate_series(
               date_trunc('month', greatest(created_at, (SELECT min(report_month) FROM monthly_traffic_reports))),
               TIMESTAMP '2025-05-01', INTERVAL 1 MONTH))::DATE AS report_month
    FROM partners
)
SELECT partner_id, report_month, traffic_delivered, warm_leads_sent, false AS inserted, report_id AS stored_report_id
FROM monthly_traffic_reports
UNION ALL
SELECT partner_id, report_month, 0, 0, true, NULL
FROM candidates ANTI JOIN monthly_traffic_reports USING (partner_id, report_month)
