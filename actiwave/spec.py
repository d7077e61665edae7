"""Fixed vocabulary of the domain: channels, the default feature spec, taxonomy rules."""

from __future__ import annotations

# Recording key: a recording is one upload of one subject.
RECORDING_KEY = ["file_id", "subject_id", "data_id"]

# The six sensor channels in storage order (accelerometer in g, gyroscope in deg/s).
CHANNELS = ["accel_x", "accel_y", "accel_z", "gyro_x", "gyro_y", "gyro_z"]

SAMPLE_RATE_HZ = 50.0
DEFAULT_WINDOW = 151
SWEEP_WINDOWS = [51, 101, 151, 201, 251, 301]

# Default feature spec: frequencies in Hz selected per channel, 65 features in all.
DEFAULT_SPEC: dict[str, list[float]] = {
    "accel_x": [0, 1, 2, 4, 5, 7, 9, 12, 16],
    "accel_y": [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12],
    "accel_z": [0, 1, 2, 3, 4, 5, 8, 12, 14],
    "gyro_x": [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13],
    "gyro_y": [0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 11],
    "gyro_z": [0, 1, 3, 4, 5, 8, 14, 17, 18],
}

# Decibel thresholds for spectral peak detection.
PEAK_THRESHOLDS_DB = [-5, -10, -15, -20]

TRANSITION = "Transition"


def spec_entries(spec: dict[str, list[float]] | None = None) -> list[tuple[str, float]]:
    """(channel, frequency) pairs in spec order: channel order, then frequency order."""
    spec = DEFAULT_SPEC if spec is None else spec
    out = []
    for channel in CHANNELS:
        for f in spec.get(channel, []):
            out.append((channel, float(f)))
    return out


def feature_name(channel: str, freq: float) -> str:
    return f"{channel}_{int(freq)}"


def feature_names(spec: dict[str, list[float]] | None = None) -> list[str]:
    names = [feature_name(c, f) for c, f in spec_entries(spec)]
    if len(set(names)) != len(names):
        raise ValueError("feature spec has frequencies that share a feature name")
    return names


FEATURE_NAMES = feature_names()

# Metadata columns of the feature store, in storage order.
STORE_META = [
    "feature_id", "featurize_id", "file", "dataset_group", "added_datetime",
    "window_size", "t_index", "label", "label_group",
]

# Taxonomy: labels assigned a group outright, before the substring rules.
PRESET_GROUPS = {
    "Non-Exercise": "Non-exercise",
    "Device on Table": "Non-exercise",
    "Rest": "Non-exercise",
    "Elliptical machine": "Machines",
    "Rowing machine": "Machines",
    "Cycling": "Machines",
    "Arm Band Adjustment": "Junk",
    "Arm straight up": "Junk",
}

# Group names produced by the ordered substring rules.
LEFT_HAND = "Left-hand repetitive exercise"
RIGHT_HAND = "Right-hand repetitive exercise"
RUN = "Run"
STRETCHING = "Stretching"
WALK = "Walk"
STATIC = "Static exercise"
NON_ARM = "Repetitive non-arm exercise"
JUNK = "Junk"
REPETITIVE = "Repetitive exercise"
# Junk rule: substrings and one exact label.
JUNK_SUBSTRINGS = ["Unl", "Tap", "Act", "Inv"]
JUNK_EXACT = "Note"
