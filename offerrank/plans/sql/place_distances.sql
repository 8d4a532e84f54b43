-- Kilometres between all prefectures on the WGS-84 ellipsoid, by Vincenty's fixed-point iteration.
WITH RECURSIVE places AS (
    SELECT pref_name, radians(longitude) AS east, 1 / 298.257223563 AS f,
           atan((1 - f) * tan(radians(latitude))) AS u
    FROM locations
),
solver AS (
    SELECT a.pref_name AS home, b.pref_name AS shop, a.f, a.u AS u1, b.u AS u2, b.east - a.east AS gap,
           0 AS step, 0::DOUBLE AS angle, 0::DOUBLE AS tilt, 0::DOUBLE AS middle, b.east - a.east AS turn
    FROM places a, places b
    UNION ALL
    SELECT home, shop, f, u1, u2, gap, step + 1, s, t, m,
           gap + (1 - c) * f * h * (s + c * sin(s) * (m + c * cos(s) * (2 * m * m - 1)))
    FROM (
        SELECT *,
               atan2(sqrt(pow(cos(u2) * sin(turn), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn), 2)),
                     sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn)) AS s,
               CASE WHEN s = 0 THEN 0 ELSE cos(u1) * cos(u2) * sin(turn) / sin(s) END AS h,
               1 - h * h AS t,
               CASE WHEN t = 0 THEN 0 ELSE cos(s) - 2 * sin(u1) * sin(u2) / t END AS m,
               f / 16 * t * (4 + f * (4 - 3 * t)) AS c
        FROM solver WHERE step < 12
    )
)
SELECT home, shop,
       6378.137 * (1 - f) * a * (angle - b * sin(angle) * (middle + b / 4 * (
           cos(angle) * (2 * middle * middle - 1)
           - b / 6 * middle * (4 * pow(sin(angle), 2) - 3) * (4 * middle * middle - 3)))) AS dist
FROM (
    SELECT *, tilt * (1 / pow(1 - f, 2) - 1) AS k,
           1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k))) AS a,
           k / 1024 * (256 + k * (-128 + k * (74 - 47 * k))) AS b
    FROM solver WHERE step = 12
)
