SELECT * EXCLUDE (line_id, rn) FROM ${rank_versions} WHERE rn = 1
