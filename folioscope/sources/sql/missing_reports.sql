-- Expected exports with no matching file in the drop folder.
WITH r AS (SELECT portfolio_key, portfolio_code, unnest(reports) AS r FROM portfolio_catalog),
cal AS (SELECT CAST(last_day(x) AS DATE) AS as_of
        FROM (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS x)),
x AS (SELECT portfolio_key, portfolio_code, r.report AS report, r.filename AS filename, r.settings AS settings,
        r.folder_name AS folder_name, r.trailing_name AS trailing_name, r.prefix_name AS prefix_name,
        r.filename_prefix AS filename_prefix, as_of, strftime(as_of, '%Y%m%d') AS d
      FROM r CROSS JOIN cal),
cat AS (SELECT portfolio_key, portfolio_code, report, as_of,
  CASE WHEN trailing_name IS NOT NULL THEN d || '_' || portfolio_code || ' ' || trailing_name || ' ' || coalesce(settings, '')
       WHEN prefix_name IS NOT NULL THEN d || '_' || prefix_name || ' ' || portfolio_code || ' ' || coalesce(settings, '')
       WHEN filename_prefix IS NOT NULL OR settings IS NOT NULL THEN d || '_' || portfolio_code || ' ' || coalesce(settings, '')
       ELSE d || '_' || folder_name END AS folder,
  CASE WHEN trailing_name IS NOT NULL OR prefix_name IS NOT NULL THEN d || '_' || portfolio_code || '_' || filename || '#'
       WHEN filename_prefix IS NOT NULL THEN d || '_' || portfolio_code || '_' || filename_prefix || '_' || filename || '#'
       WHEN settings IS NOT NULL THEN d || '_' || portfolio_code || '_' || filename || '#'
       ELSE d || '_' || filename || '#' END AS file_prefix
  FROM x),
dates AS (SELECT DISTINCT CAST(try_strptime(regexp_extract(path, '^/drop/exports/([0-9]{8})/', 1), '%Y%m%d') AS DATE) AS as_of
          FROM export_files WHERE regexp_matches(path, '^/drop/exports/[0-9]{8}/')),
exp AS (SELECT *, '/drop/exports/' || strftime(as_of, '%Y%m%d') || '/' || folder || '/' AS dir
        FROM cat WHERE as_of IN (SELECT as_of FROM dates)),
m AS (SELECT exp.portfolio_key, exp.report, exp.as_of, f.path FROM exp JOIN export_files f
      ON starts_with(f.path, exp.dir || exp.file_prefix) AND ends_with(f.path, '.csv')
     AND position('/' IN substring(f.path, length(exp.dir) + 1)) = 0)
SELECT portfolio_key, report, as_of, folder, file_prefix FROM exp
WHERE (portfolio_key, report, as_of) NOT IN (SELECT portfolio_key, report, as_of FROM m)
