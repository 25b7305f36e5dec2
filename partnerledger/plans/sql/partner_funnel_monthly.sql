WITH traffic AS (
    SELECT partner_id, date_trunc('month', report_month)::DATE AS funnel_month,
           sum(traffic_delivered) AS visitors, sum(warm_leads_sent) AS leads
    FROM monthly_traffic_reports GROUP BY ALL
),
booked AS (
    SELECT partner_id, date_trunc('month', reported_date)::DATE AS funnel_month, count(*) AS stays,
           count(*) FILTER (status = 'completed') AS completed,
           sum(final_net_revenue) FILTER (status = 'completed') AS revenue
    FROM bookings WHERE reported_date IS NOT NULL GROUP BY ALL
)
SELECT partner_id, funnel_month, coalesce(visitors, 0)::BIGINT AS traffic_delivered,
       coalesce(leads, 0)::BIGINT AS warm_leads_sent, coalesce(stays, 0) AS booking_count,
       coalesce(completed, 0) AS completed_count, coalesce(revenue, 0)::DECIMAL(20,2) AS completed_revenue,
       warm_leads_sent / nullif(traffic_delivered, 0) AS lead_rate,
       booking_count / nullif(warm_leads_sent, 0) AS booking_rate
FROM traffic FULL JOIN booked USING (partner_id, funnel_month)
WHERE partner_id IN (SELECT partner_id FROM partners)
