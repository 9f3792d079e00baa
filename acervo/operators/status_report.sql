SELECT kind, count(*) AS files, arg_max(path, (modification_time, path)) AS newest_path,
  max(modification_time) AS newest_time
FROM (SELECT *, CASE WHEN starts_with(file_name, 'resolucoes_com_textos_') AND ends_with(file_name, '.csv') THEN 'corpus'
                     WHEN starts_with(file_name, 'resolucoes_') AND ends_with(file_name, '.csv') THEN 'metadata' END AS kind
      FROM snapshot_catalog)
WHERE kind IS NOT NULL GROUP BY kind
