WITH newest AS (SELECT colecao, max(snapshot_ts) AS ts FROM resolution_meta GROUP BY colecao),
cur AS (
  SELECT min(m.row_id) AS row_id, m.snapshot_ts, m.snapshot_kind, m.colecao, m.seq, m.titulo, m.link, m.descricao,
         m.tags, m.data_publicacao, m.hora_publicacao, m.ano
  FROM resolution_meta m JOIN newest n ON m.colecao = n.colecao AND m.snapshot_ts = n.ts
  GROUP BY ALL
),
named AS (
  SELECT c.*,
    coalesce(regexp_replace(ano, '\.0$', ''), 'sem_ano') AS ano_dir,
    CASE WHEN titulo IS NULL OR titulo = '' THEN 'resolucao_sem_titulo'
         ELSE substring(trim(regexp_replace(regexp_replace(titulo, '[^-_.() a-zA-Z0-9]', '', 'g'), ' +', ' ', 'g')), 1, 100)
    END AS nome,
    CASE WHEN link IS NULL OR link = '' THEN NULL ELSE replace(link, '/view', '/@@download/file') END AS download_url
  FROM cur c
),
targeted AS (SELECT *, colecao || '/' || ano_dir || '/' || nome || '.pdf' AS target FROM named),
plan AS (
  SELECT t.*,
    EXISTS (SELECT 1 FROM pdf_files f WHERE ends_with(f.path, '/' || t.target)) AS has_file
  FROM targeted t
),
plan_a AS (
  SELECT *, CASE WHEN download_url IS NULL THEN 'skip_no_link' WHEN has_file THEN 'skip_existing' ELSE 'download' END AS action
  FROM plan
),
lat AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY requested_url ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM fetch_responses) WHERE rn = 1
),
dl AS (
  SELECT p.*, r.response_id, r.http_status, r.erro AS r_erro, r.content_length,
    CASE WHEN r.response_id IS NULL THEN 'pendente'
         WHEN r.http_status = 200 AND r.erro IS NULL THEN 'sucesso' ELSE 'erro' END AS raw
  FROM plan_a p LEFT JOIN lat r ON r.requested_url = p.download_url
  WHERE p.action = 'download'
),
dl2 AS (
  SELECT *, max(CASE WHEN raw = 'sucesso' THEN 1 ELSE 0 END) OVER (
      PARTITION BY target ORDER BY seq, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ok
  FROM dl
),
dl3 AS (SELECT *, CASE WHEN coalesce(prior_ok, 0) = 1 THEN 'pulado' ELSE raw END AS outcome FROM dl2),
ledger AS (
  SELECT row_id, colecao, seq, target, titulo, link, download_url, action, has_file, ano_dir, outcome,
    CASE WHEN outcome = 'erro' THEN coalesce(r_erro, 'HTTP ' || CAST(http_status AS VARCHAR)) END AS erro,
    CASE WHEN outcome = 'sucesso' THEN round(content_length / 1024.0, 1) END AS size_kb
  FROM dl3
  UNION ALL
  SELECT row_id, colecao, seq, target, titulo, link, download_url, action, has_file, ano_dir, 'pulado', NULL, NULL
  FROM plan_a WHERE action <> 'download'
)
SELECT row_id, titulo, link, erro FROM ledger WHERE outcome = 'erro'
