SELECT * EXCLUDE (whole, parts, points) FROM ${scored_points}
