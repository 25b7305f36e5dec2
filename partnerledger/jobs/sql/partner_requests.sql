-- Requests with the partner fields of their bodies, as posted (_text) and typed.
SELECT *, doc ->> 'name' AS name, doc ->> 'email' AS email, doc ->> 'contact_info' AS contact,
       doc ->> 'commission_type' AS kind, doc ->> 'commission_rate' AS rate_text,
       doc ->> 'flat_rate_amount' AS flat_text,
       if(rate_text SIMILAR TO '-?\d+(\.\d+)?', try_cast(rate_text AS DECIMAL(5,2)), NULL) AS rate,
       if(flat_text SIMILAR TO '-?\d+(\.\d+)?', try_cast(flat_text AS DECIMAL(10,2)), NULL) AS flat
FROM ({{jobs/distinct_requests}})
