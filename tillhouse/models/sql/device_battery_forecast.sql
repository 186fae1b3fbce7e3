WITH days AS (
    SELECT device_id, events_ts::DATE AS day, min(battery_pct) AS level,
        level - lag(level) OVER (PARTITION BY device_id ORDER BY day) AS rise
    FROM {sensor_silver_merge}
    WHERE device_id IS NOT NULL AND events_ts IS NOT NULL AND battery_pct BETWEEN 0 AND 100
    GROUP BY device_id, day
), batteries AS (
    SELECT device_id, min(day) AS in_use_since, max(day) AS last_report,
        arg_max(level, day) AS battery_pct,
        if(count(*) > 1, -regr_slope(level, day - DATE '2025-01-01'), NULL) AS drain_per_day
    FROM days d
    WHERE NOT EXISTS (
        FROM days later WHERE later.device_id = d.device_id AND later.day > d.day AND later.rise > 10
    )
    GROUP BY device_id
)
SELECT *, if(drain_per_day > 1e-6, battery_pct / drain_per_day, NULL) AS days_left FROM batteries
