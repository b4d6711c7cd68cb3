-- quarantine_booking_dates: cross-check of the Spark query, written for DuckDB over the source tables.
WITH parts AS (
  SELECT *, regexp_extract(srch_ci, '^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T][\s\S]*)?\s*$', ['y', 'm', 'd']) AS ci_p, regexp_extract(srch_co, '^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T][\s\S]*)?\s*$', ['y', 'm', 'd']) AS co_p
  FROM bookings
),
dated AS (
  SELECT * EXCLUDE (ci_p, co_p),
         CASE WHEN ci_p.y NOT IN ('', '0000') THEN CAST(try_strptime(ci_p.y || '-' || coalesce(nullif(ci_p.m, ''), '1') || '-' || coalesce(nullif(ci_p.d, ''), '1'), '%Y-%m-%d') AS DATE) END AS ci_date,
         CASE WHEN co_p.y NOT IN ('', '0000') THEN CAST(try_strptime(co_p.y || '-' || coalesce(nullif(co_p.m, ''), '1') || '-' || coalesce(nullif(co_p.d, ''), '1'), '%Y-%m-%d') AS DATE) END AS co_date
  FROM parts
)
SELECT id, srch_ci, srch_co, reason FROM (
  SELECT id, srch_ci, srch_co,
         CASE WHEN srch_co IS NULL THEN 'no_checkout'
              WHEN ci_date IS NULL AND co_date IS NULL THEN 'bad_both'
              WHEN ci_date IS NULL THEN 'bad_checkin'
              WHEN co_date IS NULL THEN 'bad_checkout' END AS reason
  FROM dated) q
WHERE reason IS NOT NULL
