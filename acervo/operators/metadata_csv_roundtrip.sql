SELECT row_id, nullif(colecao, '') AS colecao, nullif(titulo, '') AS titulo, nullif(link, '') AS link,
  nullif(descricao, '') AS descricao, nullif(tags, '') AS tags, nullif(data_publicacao, '') AS data_publicacao,
  nullif(hora_publicacao, '') AS hora_publicacao, nullif(ano, '') AS ano FROM resolution_meta
