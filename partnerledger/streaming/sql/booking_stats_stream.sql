SELECT partner_id, count(*) AS booking_count,
       count(*) FILTER (status = 'scheduled' AND service_date > '2025-06-15') AS upcoming_count,
       count(*) FILTER (status = 'scheduled' AND service_date <= '2025-06-15') AS needs_verification_count,
       count(*) FILTER (status = 'completed') AS completed_count,
       coalesce(sum(final_net_revenue) FILTER (status = 'completed'), 0)::DECIMAL(20,2) AS completed_revenue
FROM ({{jobs/booking_changes_merge}})
GROUP BY partner_id
