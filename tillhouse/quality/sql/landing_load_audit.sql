SELECT source_file, size_bytes, modified_at, count(loaded_at) AS bronze_rows,
    count(DISTINCT loaded_at) AS loads, max(loaded_at) AS last_loaded,
    CASE WHEN loads = 0 THEN 'not_loaded' WHEN size_bytes IS NULL THEN 'gone'
        WHEN modified_at > last_loaded THEN 'overwritten' WHEN loads > 1 THEN 'reloaded'
        ELSE 'loaded' END AS status
FROM landing_listing FULL JOIN {bronze_rows} USING (source_file)
GROUP BY source_file, size_bytes, modified_at
