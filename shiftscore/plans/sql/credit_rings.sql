WITH e AS (SELECT week_key, a, b, count(*) AS n FROM credit_links WHERE week_key IS NOT NULL GROUP BY ALL)
SELECT x.week_key, x.a AS person_1, x.b AS person_2, NULL AS person_3, NULL AS person_4,
       least(x.n, y.n) AS weakest_link, x.n + y.n AS n_activities
FROM e x JOIN e y ON y.week_key = x.week_key AND y.a = x.b AND y.b = x.a WHERE x.a < x.b
UNION ALL
SELECT x.week_key, x.a, x.b, y.b, NULL, least(x.n, y.n, z.n), x.n + y.n + z.n
FROM e x JOIN e y ON y.week_key = x.week_key AND y.a = x.b JOIN e z ON z.week_key = x.week_key AND z.a = y.b AND z.b = x.a
WHERE x.a < x.b AND x.a < y.b
UNION ALL
SELECT x.week_key, x.a, x.b, y.b, z.b, least(x.n, y.n, z.n, v.n), x.n + y.n + z.n + v.n
FROM e x JOIN e y ON y.week_key = x.week_key AND y.a = x.b JOIN e z ON z.week_key = x.week_key AND z.a = y.b
         JOIN e v ON v.week_key = x.week_key AND v.a = z.b AND v.b = x.a
WHERE x.a < x.b AND x.a < y.b AND x.a < z.b AND x.b <> z.b
