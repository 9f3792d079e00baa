SELECT folder, arg_max(path, (modification_time, path)) AS path,
  arg_max(file_name, (modification_time, path)) AS file_name, max(modification_time) AS modification_time
FROM (SELECT *, regexp_replace(path, '/[^/]*$', '') AS folder FROM snapshot_catalog
      WHERE starts_with(file_name, 'resolucoes_') AND ends_with(file_name, '.csv')
        AND NOT contains(file_name, 'teste') AND NOT contains(file_name, 'com_textos') AND NOT contains(file_name, 'temp'))
GROUP BY folder
