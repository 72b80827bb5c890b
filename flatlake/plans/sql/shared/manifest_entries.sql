-- The manifest, with each bound's date where the bound is a valid month or day.
SELECT *,
       CASE WHEN regexp_full_match(lo, '\d{4}-\d\d(-\d\d)?') THEN try_cast(left(lo || '-01', 10) AS DATE) END
           AS lo_date,
       CASE WHEN regexp_full_match(hi, '\d{4}-\d\d(-\d\d)?') THEN try_cast(left(hi || '-01', 10) AS DATE) END AS hi_date
FROM load_manifest
