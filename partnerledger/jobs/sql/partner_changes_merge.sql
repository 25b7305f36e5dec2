WITH valid AS (
    SELECT *, first_value(partner_id) OVER (PARTITION BY email ORDER BY received_at, request_id) AS first_claimant
    FROM ({{jobs/partner_requests}}) SEMI JOIN partners USING (partner_id)
    WHERE route = 'partner_update' AND length(name) <= 255 AND length(email) <= 255
      AND coalesce(kind IN ('percentage', 'flat_rate'), true)
      AND (rate_text IS NULL OR rate IS NOT NULL) AND (flat_text IS NULL OR flat IS NOT NULL)
),
winners AS (
    FROM valid
    WHERE partner_id = coalesce((SELECT min(p.partner_id) FROM partners p WHERE partner_email = email), first_claimant)
    QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY received_at DESC, request_id DESC) = 1
),
merged AS (
    SELECT * EXCLUDE (created_at) FROM partners ANTI JOIN winners USING (partner_id)
    UNION ALL SELECT partner_id, name, email, contact, rate, kind, flat, received_at FROM winners
)
SELECT * FROM merged ANTI JOIN (FROM api_requests WHERE route = 'partner_delete') USING (partner_id)
