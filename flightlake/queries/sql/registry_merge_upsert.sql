SELECT * EXCLUDE (update_id, changed_at) FROM updated_aircraft
