-- Each fact with its person's roster row at that moment (DuckDB dialect).
fetched AS (
    SELECT person_id AS listed, updated_at AS fetched_at, block, department, layer FROM roster_all
    QUALIFY row_number() OVER (PARTITION BY person_id, updated_at ORDER BY block, row_ord DESC) = 1
),
as_of AS (
    SELECT f.dataset, f.record_key, trim(f.person_id, ' ') AS person_id, f.event_ts, f.week_key,
           r.block, r.department, r.layer, r.fetched_at
    FROM facts f ASOF LEFT JOIN fetched r ON trim(f.person_id, ' ') = r.listed AND f.event_ts >= r.fetched_at
)
