-- One file per landing table, all accepted, every row loaded.
SELECT 'hospital_history' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM hospital_history UNION ALL
SELECT 'equz' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM equz UNION ALL
SELECT 'eqkt' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM eqkt UNION ALL
SELECT 'equi' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM equi UNION ALL
SELECT 'eqst' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM eqst UNION ALL
SELECT 'stpo' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM stpo UNION ALL
SELECT 'stas' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM stas UNION ALL
SELECT 'a909' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM a909 UNION ALL
SELECT 'konp' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM konp UNION ALL
SELECT 'inob' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM inob UNION ALL
SELECT 'ausp' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM ausp UNION ALL
SELECT 'mbew' AS table_name, CAST(1 AS BIGINT) AS n_files, CAST(0 AS BIGINT) AS n_rejected_files, count(*) AS n_rows FROM mbew
