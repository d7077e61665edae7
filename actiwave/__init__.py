"""actiwave: Spark jobs for labelled wearable sensor time series.

The library turns six-channel accelerometer and gyroscope recordings into
labelled samples, subject-disjoint splits, fixed-size windows and spectral
features, trains and compares classifiers, scores tables and streams, and
monitors drift and model quality.  Every job is a DataFrame plan; Python runs
on executors only for the FFT, stream state and tail probabilities.
"""

__all__ = ["session", "spec"]
