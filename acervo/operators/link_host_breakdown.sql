WITH newest AS (SELECT colecao, max(snapshot_ts) AS ts FROM resolution_meta GROUP BY colecao),
cur AS (
  SELECT min(m.row_id) AS row_id, m.snapshot_ts, m.snapshot_kind, m.colecao, m.seq, m.titulo, m.link, m.descricao,
         m.tags, m.data_publicacao, m.hora_publicacao, m.ano
  FROM resolution_meta m JOIN newest n ON m.colecao = n.colecao AND m.snapshot_ts = n.ts
  GROUP BY ALL
)
SELECT colecao,
  CASE WHEN link IS NULL OR link = '' OR NOT contains(link, '://') THEN ''
       ELSE lower(regexp_extract(link, '://([^/]*)', 1)) END AS host,
  CASE WHEN link IS NULL OR link = '' THEN 'empty' WHEN contains(link, '/view') THEN 'view'
       WHEN ends_with(lower(link), '.pdf') THEN 'pdf' ELSE 'other' END AS form,
  count(*) AS rows
FROM cur GROUP BY ALL
