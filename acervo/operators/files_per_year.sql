WITH p AS (SELECT string_split(path, '/') AS parts FROM pdf_files WHERE ends_with(path, '.pdf'))
SELECT parts[-3] AS colecao, parts[-2] AS ano, count(*) AS files FROM p GROUP BY ROLLUP (parts[-3], parts[-2])
