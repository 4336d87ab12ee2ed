"""Column names and constants shared by all jobs."""

SENSORS = ("acc", "gyro", "mag")
AXES = ("x", "y", "z")
CHANNELS = tuple(f"{sensor}_{axis}" for sensor in SENSORS for axis in AXES)

STATISTICS = ("mean", "std", "var", "min", "max", "range", "rms")
FEATURES = tuple(
    f"{channel}_{statistic}" for channel in CHANNELS for statistic in STATISTICS
)
FEATURES_WITH_IDS = ("subject", "repetition", *FEATURES)

# Composite key that identifies a trial.
TRIAL_IDS = ("activity", "repetition", "subject")

# Study protocol: clock period, activity code for falls, last subject ID in the training split,
# class weight for falls, and number of points in the resampling grid.
TICK_SECONDS = 0.01
FALL_ACTIVITY = 2
LAST_TRAINING_SUBJECT = 18
FALL_WEIGHT = 10.0
GRID_POINTS = 648
