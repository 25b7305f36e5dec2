SELECT upload_id, filename, report_month, outcome, count(record_number) AS records_total,
       count(record_number) FILTER (usable) AS records_success,
       count(record_number) FILTER (NOT usable) AS records_failed
FROM ({{jobs/upload_records}})
GROUP BY ALL
