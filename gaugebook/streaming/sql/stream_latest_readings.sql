SELECT station_id, obs_date, element, obs_value, quality_flag, update_id, issued_at
FROM winning_updates
WHERE NOT is_delete
