-- Each run's mode and business date.
-- uses: iso_forms
WITH typed AS (
    SELECT *, replace(regexp_extract(date_from, (SELECT pattern FROM iso_forms), 1), '-', '') AS digits
    FROM sync_runs
), parsed AS (
    SELECT *, CASE WHEN digits NOT LIKE '0000%' THEN try_strptime(digits, '%Y%m%d')::DATE END AS chosen FROM typed
)
SELECT run_id, job, CASE WHEN prod_flag THEN 'prod' ELSE 'test' END AS mode,
       coalesce(chosen, timezone('Europe/Oslo', requested_at)::DATE - 1) AS business_date,
       chosen IS NULL AS used_fallback
FROM parsed
