WITH lines AS (
    SELECT partner_id, commission_type, commission_rate, flat_rate_amount, billing_cycle,
           row_number() OVER (PARTITION BY partner_id ORDER BY billing_cycle, line_item_id) AS place,
           row_number() OVER (PARTITION BY partner_id, commission_type, commission_rate, flat_rate_amount
                              ORDER BY billing_cycle, line_item_id) AS place_among_equal
    FROM invoice_line_items JOIN invoices USING (invoice_id)
    WHERE billing_cycle IS NOT NULL
)
SELECT partner_id, row_number() OVER (PARTITION BY partner_id ORDER BY min(place)) AS period_number,
       commission_type, commission_rate, flat_rate_amount, min(billing_cycle) AS first_cycle,
       max(billing_cycle) AS last_cycle, count(*) AS line_count,
       row_number() OVER (PARTITION BY partner_id ORDER BY min(place) DESC) = 1 AS is_current
FROM lines
GROUP BY partner_id, commission_type, commission_rate, flat_rate_amount, place - place_among_equal
