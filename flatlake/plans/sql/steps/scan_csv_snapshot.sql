SELECT * EXCLUDE (taken_on) FROM snapshot_sales WHERE taken_on = (SELECT max(taken_on) FROM snapshot_lines)
