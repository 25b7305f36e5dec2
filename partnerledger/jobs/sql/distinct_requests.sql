-- Requests once each; doc is the body if that is a JSON object.
SELECT *, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
FROM (SELECT DISTINCT * FROM api_requests)
