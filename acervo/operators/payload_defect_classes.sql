WITH scanned AS (
  SELECT path, length, CAST(content AS VARCHAR) AS s,
    string_split(path, '/') AS parts
  FROM pdf_files WHERE ends_with(path, '.pdf')
),
named AS (
  SELECT *, parts[-2] AS ano, parts[-3] AS colecao, regexp_replace(parts[-1], '\.[^.]*$', '') AS nome FROM scanned
),
tri AS (
  SELECT path, colecao || '/' || ano || '/' || nome AS chave, colecao, ano, nome, length,
    CASE WHEN length < 100 THEN 'Arquivo não existe ou é muito pequeno'
         WHEN NOT starts_with(s, '%PDF-') THEN 'Arquivo não é um PDF válido'
         WHEN NOT contains(s, '/Root') THEN 'Arquivo corrompido (sem objeto /Root)' END AS motivo,
    CAST((length(s) - length(replace(s, '/Type /Page', ''))) // 11 - (length(s) - length(replace(s, '/Type /Pages', ''))) // 12 AS BIGINT) AS page_markers
  FROM named
)
SELECT colecao, ano, coalesce(motivo, 'ok') AS motivo, count(*) AS files, sum(length) AS bytes,
  count(*) FILTER (WHERE page_markers = 0) AS no_markers
FROM tri GROUP BY ALL
