WITH dedup AS (
  SELECT min(response_id) AS response_id, requested_url, requested_at, http_status, content_type,
         content_disposition, content_length, erro, count(*) AS copies
  FROM fetch_responses GROUP BY ALL
),
r AS (SELECT *, coalesce(http_status = 200 AND erro IS NULL, false) AS ok FROM dedup),
f AS (SELECT requested_url, min(requested_at) FILTER (WHERE ok) AS first_ok FROM r GROUP BY requested_url)
SELECT r.requested_url, count(*) AS attempts, bool_or(ok) AS succeeded,
  count(*) FILTER (WHERE f.first_ok IS NULL OR r.requested_at < f.first_ok) AS failures_before_success,
  arg_max_null(http_status, (requested_at, response_id)) AS last_status
FROM r JOIN f USING (requested_url) GROUP BY r.requested_url
