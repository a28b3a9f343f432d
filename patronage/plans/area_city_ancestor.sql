-- Nearest city-level ancestor-or-self of each area, at most two levels up.
SELECT a.id,
       CASE WHEN a.pid < 34 THEN a.id WHEN p.pid < 34 THEN p.id WHEN g.pid < 34 THEN g.id END AS city_id
FROM areas a LEFT JOIN areas p ON p.id = a.pid LEFT JOIN areas g ON g.id = p.pid
