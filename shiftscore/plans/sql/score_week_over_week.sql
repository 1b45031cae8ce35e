SELECT c.week_key, c.block, c.person_id, c.total_ach, p.total_ach AS prev_total,
       CAST(c.total_ach - p.total_ach AS INTEGER) AS delta
FROM card c LEFT JOIN card p ON p.block = c.block AND p.person_id = c.person_id
 AND p.week_start = c.week_start - INTERVAL 7 DAY
