-- Every target row with lenient numbers, a clean flag and a duplicate-key flag.
SELECT territory, periode, flag_days,
    CASE WHEN target_io IS NULL THEN NULL
         WHEN regexp_extract(target_io, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) = '' THEN 0.0
         ELSE CAST(regexp_extract(target_io, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) AS DOUBLE) END AS target_io,
    CASE WHEN target_re IS NULL THEN NULL
         WHEN regexp_extract(target_re, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) = '' THEN 0.0
         ELSE CAST(regexp_extract(target_re, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) AS DOUBLE) END AS target_re,
    CASE WHEN target_ps IS NULL THEN NULL
         WHEN regexp_extract(target_ps, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) = '' THEN 0.0
         ELSE CAST(regexp_extract(target_ps, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))', 1) AS DOUBLE) END AS target_ps,
    (target_io IS NULL OR regexp_full_match(trim(target_io), '[+-]?(\d+(\.\d*)?|\.\d+)'))
      AND (target_re IS NULL OR regexp_full_match(trim(target_re), '[+-]?(\d+(\.\d*)?|\.\d+)'))
      AND (target_ps IS NULL OR regexp_full_match(trim(target_ps), '[+-]?(\d+(\.\d*)?|\.\d+)')) AS clean,
    count(*) OVER (PARTITION BY territory, periode, flag_days) > 1 AS dup_key
FROM site_targets
