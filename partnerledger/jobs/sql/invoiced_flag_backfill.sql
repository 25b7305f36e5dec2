SELECT booking_id, b.invoiced AS invoiced_before, billed OR b.invoiced IS TRUE AS invoiced,
       CASE WHEN billed AND b.invoiced IS NOT TRUE THEN 'flagged'
            WHEN b.invoiced IS NULL THEN 'defaulted' ELSE 'kept' END AS effect
FROM (
    SELECT *,
           booking_id IN (SELECT booking_id FROM ({{plans/charges}}) WHERE status IS DISTINCT FROM 'failed') AS billed
    FROM bookings
) b
