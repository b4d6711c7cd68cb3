-- booking_lead_days: cross-check of the Spark query, written for DuckDB over the source tables.
WITH parts AS (
  SELECT *, regexp_extract(srch_ci, '^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T][\s\S]*)?\s*$', ['y', 'm', 'd']) AS ci_p, regexp_extract(srch_co, '^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T][\s\S]*)?\s*$', ['y', 'm', 'd']) AS co_p
  FROM bookings
),
dated AS (
  SELECT * EXCLUDE (ci_p, co_p),
         CASE WHEN ci_p.y NOT IN ('', '0000') THEN CAST(try_strptime(ci_p.y || '-' || coalesce(nullif(ci_p.m, ''), '1') || '-' || coalesce(nullif(ci_p.d, ''), '1'), '%Y-%m-%d') AS DATE) END AS ci_date,
         CASE WHEN co_p.y NOT IN ('', '0000') THEN CAST(try_strptime(co_p.y || '-' || coalesce(nullif(co_p.m, ''), '1') || '-' || coalesce(nullif(co_p.d, ''), '1'), '%Y-%m-%d') AS DATE) END AS co_date
  FROM parts
),
lead AS (
  SELECT id, date_time, srch_ci, ci_date, regexp_extract(date_time, '^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T][\s\S]*)?\s*$', ['y', 'm', 'd']) AS dt_p FROM dated
)
SELECT id, date_time, srch_ci, CAST(datediff('day', CASE WHEN dt_p.y NOT IN ('', '0000') THEN CAST(try_strptime(dt_p.y || '-' || coalesce(nullif(dt_p.m, ''), '1') || '-' || coalesce(nullif(dt_p.d, ''), '1'), '%Y-%m-%d') AS DATE) END, ci_date) AS INTEGER) AS lead_days FROM lead
