WITH feeds AS (
    SELECT 'all' AS feed, NULL AS owner, * FROM email_activity_log
    UNION ALL SELECT 'partner', partner_id, * FROM email_activity_log WHERE partner_id IS NOT NULL
)
SELECT feed, email_id,
       row_number() OVER (PARTITION BY feed, owner ORDER BY sent_at DESC NULLS FIRST, email_id DESC)::INT
           AS sort_position,
       partner_id, partner_name, template_key, recipient_email, subject, sent_at, status
FROM feeds LEFT JOIN partners USING (partner_id)
QUALIFY sort_position <= if(feed = 'all', 100, 50)
