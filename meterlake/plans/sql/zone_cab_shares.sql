, zones AS (
    SELECT zone_id, count(*) FILTER (starts) AS pickups, count(*) FILTER (NOT starts) AS dropoffs
    FROM (
        SELECT pickup_location_id AS zone_id, true AS starts FROM silver
        UNION ALL SELECT dropoff_location_id, false FROM silver
    ) GROUP BY zone_id
),
chances AS (
    SELECT a.zone_id AS origin, b.zone_id,
        CASE WHEN a.pickups = 0 THEN 1e0 / n ELSE 85e-2 * coalesce(t.trips, 0) / a.pickups + 15e-2 / n END AS chance
    FROM zones a CROSS JOIN zones b CROSS JOIN (SELECT count(*) AS n FROM zones) LEFT JOIN (
        SELECT pickup_location_id AS origin, dropoff_location_id AS zone_id, count(*) AS trips FROM silver GROUP BY ALL
    ) t ON t.origin = a.zone_id AND t.zone_id = b.zone_id
),
-- 200 moves of all cabs, from equal shares
moves AS (
    WITH RECURSIVE moved AS (
        SELECT 0 AS move, zone_id, 1e0 / (SELECT count(*) FROM zones) AS cab_share FROM zones
        UNION ALL
        SELECT m.move + 1, c.zone_id, sum(m.cab_share * c.chance)
        FROM moved m JOIN chances c ON c.origin = m.zone_id WHERE m.move < 200 GROUP BY m.move, c.zone_id
    )
    SELECT * FROM moved WHERE move = 200
)
SELECT zone_id, pickups, dropoffs, cab_share FROM zones JOIN moves USING (zone_id)
