WITH RECURSIVE folded AS (
    SELECT partner_id, nullif(trim(lower(partner_email), ' '), '') AS email,
           nullif(trim(lower(contact_info), ' '), '') AS contact
    FROM partners
),
links AS (
    SELECT a.partner_id AS one, b.partner_id AS other FROM folded a JOIN folded b USING (email)
    UNION SELECT a.partner_id, b.partner_id FROM folded a JOIN folded b USING (contact)
),
reach AS (
    SELECT partner_id, partner_id AS reached FROM partners
    UNION SELECT partner_id, other FROM reach JOIN links ON one = reached
),
owed AS (
    SELECT partner_id AS reached, sum(amount) AS amount FROM invoices WHERE status IN ('pending', 'sent') GROUP BY 1
)
SELECT partner_id, min(reached) AS group_id, count(*) AS group_size,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS group_outstanding
FROM reach LEFT JOIN owed USING (reached)
GROUP BY 1
