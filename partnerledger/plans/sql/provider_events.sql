-- Webhook deliveries with the values of their bodies.
SELECT *, doc ->> '$.event_type' AS event_type, doc ->> '$.resource.id' AS external_invoice_id,
       doc ->> '$.resource.status' AS provider_status, doc ->> '$.resource.amount.value' AS paid_text
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM payment_events)
