WITH dedup AS (
  SELECT min(response_id) AS response_id, requested_url, requested_at, http_status, content_type,
         content_disposition, content_length, erro, count(*) AS copies
  FROM fetch_responses GROUP BY ALL
)
SELECT * FROM dedup
