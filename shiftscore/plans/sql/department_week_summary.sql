SELECT week_key, department, count(*) AS n_people, count(total_ach) AS n_scored,
       avg(total_ach) AS mean_total, count(*) FILTER (WHERE total_ach >= 100) AS n_green,
       count(*) FILTER (WHERE total_ach < 75) AS n_red
FROM card GROUP BY week_key, department
