"""Column names and constants for the display-ad log."""

DENSE_COLUMNS = tuple(f"i{index}" for index in range(1, 14))
SPARSE_COLUMNS = tuple(f"c{index}" for index in range(1, 27))

# Placeholders for missing and out-of-vocabulary tokens.
MISSING_TOKEN = "-1"
UNKNOWN_TOKEN = "<unk>"

# Conventional clipping thresholds for i1..i13: roughly each count feature's 95th percentile in display-ad traffic.
DENSE_CAPS = (20, 600, 100, 50, 64000, 500, 100, 50, 500, 10, 10, 10, 50)

# Prediction log tasks with binary labels: click (ctr), and click plus conversion (ctcvr).
BINARY_TASKS = ("ctr", "ctcvr")
