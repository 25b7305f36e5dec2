SELECT partner_id, partner_name, billing_cycle, outcome, eligible_count AS line_count,
       (SELECT count(*) FROM ({{plans/commission_lines}}) c
        WHERE c.partner_id = partners.partner_id AND revenue IS NULL) AS unpriced_count,
       amount, row_number() OVER (ORDER BY partner_name, partner_id) AS sort_position
FROM ({{jobs/consolidated_invoicing_run}}) JOIN partners USING (partner_id)
