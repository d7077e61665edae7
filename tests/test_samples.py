"""Sample-level jobs against their DuckDB statements, on the regular and the odd tables."""

import pyarrow as pa
import pytest

from actiwave import spec
from actiwave.operators import windows
from actiwave.plans import labelling, windowing
from tests.oracle import assert_same, duck, sf_dir

CASES = [
    (labelling.interval_label, labelling.INTERVAL_LABEL_SQL),
    (labelling.label_group_lookup, labelling.LABEL_GROUP_LOOKUP_SQL),
    (labelling.taxonomy_rules, labelling.TAXONOMY_RULES_SQL),
    (labelling.taxonomy_invert, labelling.TAXONOMY_INVERT_SQL),
    (labelling.time_slice, labelling.TIME_SLICE_SQL),
    (labelling.channels_long, labelling.CHANNELS_LONG_SQL),
    (labelling.sample_coverage, labelling.SAMPLE_COVERAGE_SQL),
    (labelling.interval_audit, labelling.INTERVAL_AUDIT_SQL),
    (windowing.count_windows, windowing.COUNT_WINDOWS_SQL),
    (windowing.window_labels, windowing.WINDOW_LABELS_SQL),
    (windowing.window_spectrum, windowing.WINDOW_SPECTRUM_SQL),
    (windowing.band_bins, windowing.BAND_BINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder) if folder != "odd" else sf_dir("odd")
    assert_same(job(spark, root), duck(root), sql)


def test_windows_of_all_sizes_are_cut_from_one_block():
    """Positions 7 to 26 of a recording of 27 samples: a last window that ends with the recording drops."""
    labels = ["a"] * 5 + [None] * 6 + ["b", None, "c"] + ["d"] * 6
    block = {"pos": list(range(7, 27)), "n_total": [27] * 20, "sample_idx": list(range(107, 127)), "label": labels,
             "x": [None, *(float(i) for i in range(19))], **{c: [1] * 20 for c in spec.RECORDING_KEY}}
    shuffled = pa.table(block).take([*range(1, 20, 2), *range(0, 20, 2)])
    found = windows._cut_block(shuffled, [3, 5, 30], ["label"], ["x"], True).to_pylist()
    expected = []
    for n in (3, 5, 30):
        for t in range(27 // n):
            a, b = t * n - 7, t * n - 7 + n
            if a >= 0 and b + 7 <= 26:
                mixed = len(set(labels[a:b]) - {None}) > 1
                expected.append({**dict.fromkeys(spec.RECORDING_KEY, 1), "window_size": n, "t_index": t, "first_sample_idx": 107 + a,
                                 "last_sample_idx": 106 + b, "label": spec.TRANSITION if mixed else labels[a], "x": block["x"][a:b]})
    assert found == expected and any(w["label"] == spec.TRANSITION for w in found)
