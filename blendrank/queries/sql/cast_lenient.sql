SELECT * EXCLUDE (captured_at, usable) FROM numbered_baseline
