"""Thresholds on scores whose result is plain to see."""

import numpy as np

from feedkeeper.llm.calibration import recall_threshold


def test_the_threshold_keeps_the_recall_where_scores_overlap():
    chance = np.concatenate((np.linspace(0.1, 0.9, 100), np.linspace(0.0, 0.6, 100)))
    y = np.repeat([1, 0], 100)
    threshold = recall_threshold(chance, y, 0.95)
    assert threshold < 0.5
    assert (chance[:100] >= threshold).sum() == 95
