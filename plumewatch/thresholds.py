"""Default CO alert thresholds for the sensor network."""

LOW_CO = 55
HIGH_CO = 50
VERY_HIGH_CO = 120
SEVERE_CO = 200

# Low-CO thresholds for time-first input: completed files, station folders and directory trees.
LOW_CO_FILES = 100
LOW_CO_FOLDERS = 120
LOW_CO_TREE = 200

# Upper limit of the instruments' range. Values below 0 or above this are error codes or faults.
FULL_SCALE_CO = 1000
