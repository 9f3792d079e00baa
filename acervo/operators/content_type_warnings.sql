SELECT response_id, requested_url, content_type, content_disposition FROM fetch_responses
WHERE http_status = 200 AND NOT contains(lower(coalesce(content_type, '')), 'pdf') AND content_disposition IS NOT NULL
