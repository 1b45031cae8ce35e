-- Scores of the roster rows in roster_scope against that week's facts.
scored AS (
    SELECT r.*, 7 - r.absent_days AS p,
           TRY_CAST(nullif(regexp_replace(r.layer, '[^0-9]', '', 'g'), '') AS INTEGER) AS layer_num
    FROM roster_scope r
),
base AS (
    SELECT s.*,
           (s.layer_num = 1 AND upper(coalesce(s.department, '')) LIKE '%OPERATION%')
           OR (s.layer_num = 3 AND upper(coalesce(s.department, '')) LIKE '%HSE%'
               AND right(s.person_id, 1) IN ('0', '2', '4', '6', '8')) AS is_special,
           coalesce(c.inspection, 0) AS i, coalesce(c.hazard, 0) AS h,
           coalesce(c.flagged, 0) AS flagged_actual, coalesce(c.oak, 0) AS oak_actual,
           coalesce(c.observation, 0) AS observation_actual, coalesce(c.coaching, 0) AS coaching_actual,
           coalesce(c.post_event, 0) AS post_event_actual, coalesce(c.real_time, 0) AS real_time_actual
    FROM scored s LEFT JOIN counts c ON c.week_key = s.week_key AND c.person_id = s.person_id
    WHERE s.layer_num BETWEEN 1 AND 4
),
plans AS (
    SELECT *,
      CASE WHEN p <= 4 THEN 0 WHEN NOT is_special THEN 1
           WHEN i + h = 0 THEN (2 * 3 * p + 7) // 14
           ELSE (2 * p * i + (i + h)) // (2 * (i + h)) END AS inspection_plan,
      CASE WHEN p <= 4 THEN 0 ELSE CASE layer_num WHEN 1 THEN 3 * p WHEN 2 THEN 2 * p ELSE p END END AS oak_plan,
      CASE WHEN p <= 4 THEN 0 ELSE CASE layer_num WHEN 1 THEN p WHEN 2 THEN 3 ELSE 2 END END AS observation_plan,
      CASE WHEN p <= 4 THEN 0 ELSE 3 END AS coaching_plan,
      CASE WHEN p <= 4 THEN 0 ELSE CASE layer_num WHEN 1 THEN 0 WHEN 2 THEN 7 WHEN 3 THEN 3 ELSE 1 END END AS post_event_plan,
      CASE WHEN p <= 4 THEN 0 ELSE CASE layer_num WHEN 1 THEN 3 * p WHEN 2 THEN 7 WHEN 3 THEN 3 ELSE 1 END END AS real_time_plan
    FROM base
),
plans2 AS (
    SELECT *, CASE WHEN p <= 4 THEN 0 WHEN NOT is_special THEN 1 ELSE p - inspection_plan END AS hazard_plan
    FROM plans
),
ach AS (
    SELECT *,
      CASE WHEN inspection_plan = 0 THEN 0 ELSE least(100, (200 * i + inspection_plan) // (2 * inspection_plan)) END AS inspection_ach,
      CASE WHEN hazard_plan = 0 THEN 0 ELSE least(100, (200 * h + hazard_plan) // (2 * hazard_plan)) END AS hazard_ach,
      CASE WHEN inspection_plan + hazard_plan = 0 THEN 0 ELSE least(100, (200 * flagged_actual + inspection_plan + hazard_plan) // (2 * (inspection_plan + hazard_plan))) END AS flagged_ach,
      CASE WHEN oak_plan = 0 THEN 0 ELSE least(100, (200 * oak_actual + oak_plan) // (2 * oak_plan)) END AS oak_ach,
      CASE WHEN observation_plan = 0 THEN 0 ELSE least(100, (200 * observation_actual + observation_plan) // (2 * observation_plan)) END AS observation_ach,
      CASE WHEN coaching_plan = 0 THEN 0 ELSE least(100, (200 * coaching_actual + coaching_plan) // (2 * coaching_plan)) END AS coaching_ach,
      CASE WHEN post_event_plan = 0 THEN 0 ELSE least(100, (200 * post_event_actual + post_event_plan) // (2 * post_event_plan)) END AS post_event_ach,
      CASE WHEN real_time_plan = 0 THEN 0 ELSE least(100, (200 * real_time_actual + real_time_plan) // (2 * real_time_plan)) END AS real_time_ach
    FROM plans2
),
tot AS (
    SELECT *,
      (inspection_plan > 0)::INT + (hazard_plan > 0)::INT + (oak_plan > 0)::INT
        + (observation_plan > 0)::INT + (coaching_plan > 0)::INT AS n_active,
      CASE WHEN inspection_plan > 0 THEN inspection_ach ELSE 0 END
        + CASE WHEN hazard_plan > 0 THEN hazard_ach ELSE 0 END
        + CASE WHEN oak_plan > 0 THEN oak_ach ELSE 0 END
        + CASE WHEN observation_plan > 0 THEN observation_ach ELSE 0 END
        + CASE WHEN coaching_plan > 0 THEN coaching_ach ELSE 0 END AS ach_sum
    FROM ach
),
card AS (
SELECT week_start, layer_num, is_special, n_active, p AS present_days, person_id, name, department, layer, job_title,
       CAST(CASE WHEN n_active > 0 THEN (2 * ach_sum + n_active) // (2 * n_active) END AS INTEGER) AS total_ach,
       CAST(inspection_plan AS INTEGER) AS inspection_plan, CAST(i AS BIGINT) AS inspection_actual, CAST(inspection_ach AS INTEGER) AS inspection_ach,
       CAST(hazard_plan AS INTEGER) AS hazard_plan, CAST(h AS BIGINT) AS hazard_actual, CAST(hazard_ach AS INTEGER) AS hazard_ach,
       CAST(inspection_plan + hazard_plan AS INTEGER) AS flagged_plan, CAST(flagged_actual AS BIGINT) AS flagged_actual, CAST(flagged_ach AS INTEGER) AS flagged_ach,
       CAST(oak_plan AS INTEGER) AS oak_plan, CAST(oak_actual AS BIGINT) AS oak_actual, CAST(oak_ach AS INTEGER) AS oak_ach,
       CAST(observation_plan AS INTEGER) AS observation_plan, CAST(observation_actual AS BIGINT) AS observation_actual, CAST(observation_ach AS INTEGER) AS observation_ach,
       CAST(coaching_plan AS INTEGER) AS coaching_plan, CAST(coaching_actual AS BIGINT) AS coaching_actual, CAST(coaching_ach AS INTEGER) AS coaching_ach,
       week_key, block,
       CAST(post_event_plan AS INTEGER) AS post_event_plan, CAST(post_event_actual AS BIGINT) AS post_event_actual, CAST(post_event_ach AS INTEGER) AS post_event_ach,
       CAST(real_time_plan AS INTEGER) AS real_time_plan, CAST(real_time_actual AS BIGINT) AS real_time_actual, CAST(real_time_ach AS INTEGER) AS real_time_ach
FROM tot
)
