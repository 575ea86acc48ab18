SELECT * EXCLUDE (last_landed_at) FROM pictures
