-- Partners with the terms that billing applies to them.
SELECT *, coalesce(commission_type = 'flat_rate' AND flat_rate_amount IS NOT NULL, false) AS flat,
       coalesce(commission_rate, 15)::DECIMAL(20,2) AS rate
FROM partners
