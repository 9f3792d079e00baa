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
)
SELECT row_id, colecao, seq, ano_dir, nome, target, download_url, action FROM plan_a
