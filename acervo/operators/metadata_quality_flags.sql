WITH f AS (
  SELECT row_id,
    (titulo IS NULL OR regexp_replace(titulo, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '' OR titulo = 'NA') AS no_title,
    (link IS NULL OR regexp_replace(link, '^[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS no_link,
    NOT coalesce(regexp_matches(ano, '^[0-9]{4}$') AND CAST(ano AS INT) BETWEEN 1988 AND 2025, false) AS bad_year,
    (data_publicacao IS NOT NULL AND NOT coalesce((regexp_matches(data_publicacao, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(data_publicacao, '%d/%m/%Y') IS NOT NULL
   AND CAST(substring(data_publicacao, 7, 4) AS INT) >= 1), false)) AS bad_date,
    coalesce(coalesce((regexp_matches(data_publicacao, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(data_publicacao, '%d/%m/%Y') IS NOT NULL
   AND CAST(substring(data_publicacao, 7, 4) AS INT) >= 1), false) AND substring(data_publicacao, 7, 4) <> ano, false) AS date_year_mismatch
  FROM resolution_meta
)
SELECT *, NOT (no_title OR no_link OR bad_year) AS ok FROM f
