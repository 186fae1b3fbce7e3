WITH RECURSIVE passes(device_id, sensor, rounds, total, remaining) AS (
    SELECT device_id, sensor, 0, count(*), list(sensor_value)
    FROM {sensor_silver_merge}
    WHERE device_id IS NOT NULL AND sensor IS NOT NULL AND sensor_value IS NOT NULL
    GROUP BY device_id, sensor
    UNION ALL
    SELECT device_id, sensor, rounds + 1, total, near FROM (
        SELECT *, [v FOR v IN remaining IF abs(v - mean) <= reach] AS near FROM (
            SELECT *, list_avg(remaining) AS mean, 3 * list_stddev_pop(remaining) + 1e-6 AS reach
            FROM passes
        )
    )
    WHERE len(near) < len(remaining)
)
SELECT device_id, sensor, rounds, len(remaining) AS kept, total - len(remaining) AS removed,
    list_avg(remaining) AS baseline_mean, list_min(remaining) AS lowest,
    list_max(remaining) AS highest
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY device_id, sensor)
