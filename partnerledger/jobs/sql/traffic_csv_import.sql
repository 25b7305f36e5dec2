WITH winners AS (
    FROM ({{jobs/upload_records}}) WHERE usable
    QUALIFY row_number() OVER (PARTITION BY partner_id, report_month
                               ORDER BY uploaded_at DESC NULLS LAST, upload_id DESC, record_number DESC) = 1
)
SELECT partner_id, report_month, coalesce(visitors, t.traffic_delivered) AS traffic_delivered,
       coalesce(leads, t.warm_leads_sent) AS warm_leads_sent,
       CASE WHEN upload_id IS NULL THEN 'kept' WHEN report_id IS NULL THEN 'inserted' ELSE 'updated' END AS effect,
       upload_id, report_id AS stored_report_id
FROM monthly_traffic_reports t FULL JOIN winners USING (partner_id, report_month)
