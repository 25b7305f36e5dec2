SELECT report_month, count(*) AS partner_count, count(upload_id) AS uploaded_count,
       coalesce(sum(traffic_delivered), 0)::BIGINT AS traffic_delivered,
       coalesce(sum(warm_leads_sent), 0)::BIGINT AS warm_leads_sent
FROM ({{jobs/traffic_csv_import}})
GROUP BY report_month
