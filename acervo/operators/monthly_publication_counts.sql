WITH newest AS (SELECT colecao, max(snapshot_ts) AS ts FROM resolution_meta GROUP BY colecao),
cur AS (
  SELECT min(m.row_id) AS row_id, m.snapshot_ts, m.snapshot_kind, m.colecao, m.seq, m.titulo, m.link, m.descricao,
         m.tags, m.data_publicacao, m.hora_publicacao, m.ano
  FROM resolution_meta m JOIN newest n ON m.colecao = n.colecao AND m.snapshot_ts = n.ts
  GROUP BY ALL
),
d AS (SELECT colecao, ano, trim(data_publicacao) AS dp FROM cur),
v AS (SELECT *, coalesce((regexp_matches(dp, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(dp, '%d/%m/%Y') IS NOT NULL
   AND CAST(substring(dp, 7, 4) AS INT) >= 1), false) AS ok FROM d)
SELECT colecao,
  CASE WHEN ok THEN make_date(CAST(substring(dp, 7, 4) AS INT), CAST(substring(dp, 4, 2) AS INT), 1) END AS month,
  count(*) AS acts,
  count(*) FILTER (WHERE ok AND CAST(substring(dp, 7, 4) AS INT) > try_cast(regexp_replace(ano, '\.0$', '') AS INT)) AS late
FROM v GROUP BY ALL
