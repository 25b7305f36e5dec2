SELECT partner_id, row_number() OVER (ORDER BY partner_name, partner_id) AS sort_position, partner_name,
       partner_email, contact_info, commission_type, commission_rate, flat_rate_amount
FROM partners
