WITH newest AS (SELECT colecao, max(snapshot_ts) AS ts FROM resolution_meta GROUP BY colecao),
cur AS (
  SELECT min(m.row_id) AS row_id, m.snapshot_ts, m.snapshot_kind, m.colecao, m.seq, m.titulo, m.link, m.descricao,
         m.tags, m.data_publicacao, m.hora_publicacao, m.ano
  FROM resolution_meta m JOIN newest n ON m.colecao = n.colecao AND m.snapshot_ts = n.ts
  GROUP BY ALL
),
pieces AS (
  SELECT DISTINCT row_id, regexp_replace(ano, '\.0$', '') AS ano, regexp_replace(p, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tag
  FROM cur, unnest(string_split(tags, ',')) AS u(p) WHERE tags IS NOT NULL
)
SELECT ano, tag, count(*) AS rows FROM pieces WHERE tag <> '' GROUP BY ano, tag
