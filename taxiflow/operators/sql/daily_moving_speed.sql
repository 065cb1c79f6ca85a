-- Per day, distance over time across vehicle-days with positive duration.
SELECT stat_date, sum(total_distance_km) AS total_distance_km, sum(total_duration_min) AS total_duration_min,
       sum(total_distance_km) / (sum(total_duration_min) / 60.0) AS moving_avg_speed_kmh
FROM vehicle_day_profile WHERE total_duration_min > 0 GROUP BY stat_date
