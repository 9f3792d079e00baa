WITH r AS (
  SELECT colecao, link, regexp_replace(ano, '\.0$', '') AS ano, seq, titulo, descricao, tags, data_publicacao,
         hora_publicacao, snapshot_ts, row_id
  FROM resolution_meta WHERE link IS NOT NULL AND link <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY colecao, link ORDER BY snapshot_ts DESC, seq DESC, row_id DESC) AS rn,
    count(DISTINCT snapshot_ts) OVER (PARTITION BY colecao, link) AS versions,
    min(snapshot_ts) OVER (PARTITION BY colecao, link) AS first_seen,
    max(snapshot_ts) OVER (PARTITION BY colecao, link) AS last_seen
  FROM r
)
SELECT colecao, link, ano, seq, titulo, descricao, tags, data_publicacao, hora_publicacao, versions, first_seen, last_seen
FROM ranked WHERE rn = 1
