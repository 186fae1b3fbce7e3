SELECT *, 'INSERT' AS change_action, false AS is_update
FROM {bronze_rows}
QUALIFY loaded_at >= (max(loaded_at) OVER (PARTITION BY feed))::DATE - 7
