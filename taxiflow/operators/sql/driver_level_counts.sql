-- Vehicles per driver activity level, all four listed.
SELECT l.level AS driver_activity_level, count(v.driver_activity_level) AS vehicle_cnt
FROM (VALUES ('low'), ('medium'), ('high'), ('core')) l(level)
LEFT JOIN vehicle_profile_5d v ON v.driver_activity_level = l.level
GROUP BY l.level
