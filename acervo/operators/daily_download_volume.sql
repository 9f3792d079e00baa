WITH dedup AS (
  SELECT min(response_id) AS response_id, requested_url, requested_at, http_status, content_type,
         content_disposition, content_length, erro, count(*) AS copies
  FROM fetch_responses GROUP BY ALL
)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS responses,
  sum(coalesce(content_length, 0)) AS bytes, count(DISTINCT requested_url) AS urls
FROM dedup WHERE http_status = 200 AND erro IS NULL GROUP BY 1
