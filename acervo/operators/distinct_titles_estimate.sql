SELECT colecao, count(*) AS rows, count(DISTINCT titulo) AS distinct_titles
FROM resolution_meta WHERE titulo IS NOT NULL GROUP BY colecao
