SELECT colecao, ano, pagina, count(*) AS fetches, count(DISTINCT html) AS distinct_bodies,
  (count(DISTINCT http_status) + max(CASE WHEN http_status IS NULL THEN 1 ELSE 0 END) > 1
   OR count(DISTINCT html) + max(CASE WHEN html IS NULL THEN 1 ELSE 0 END) > 1) AS changed,
  min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM listing_html GROUP BY colecao, ano, pagina HAVING count(*) >= 2
