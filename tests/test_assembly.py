"""People assembled from connections of one image: merging, overlaps and a third person at a joint."""

import pandas as pd
import pytest

from wayline.keypoints.decode import _assemble
from wayline.keypoints.skeleton import ASSEMBLY_ORDER, LIMBS


def people(connections, peaks=()):
    """Connections are (step, peak_a, peak_b, score); peaks are (id, score)."""
    rows = [(1, -1, -1, peak, -1, score) for peak, score in peaks]
    rows += [(1, ASSEMBLY_ORDER[step], step, a, b, score) for step, a, b, score in connections]
    return _assemble(pd.DataFrame(rows, columns=["image_id", "limb", "step", "peak_a", "peak_b", "score"]))


def steps_sharing(part_of_first):
    """Two steps whose limbs have a joint in common with the given one's second end."""
    return [s for s in range(len(ASSEMBLY_ORDER)) if part_of_first in LIMBS[ASSEMBLY_ORDER[s]]]


def test_a_chain_grows_one_person():
    second = LIMBS[ASSEMBLY_ORDER[0]][1]
    later = next(s for s in steps_sharing(second) if s > 0 and LIMBS[ASSEMBLY_ORDER[s]][0] == second)
    found = people([(0, 1, 2, 0.5), (later, 2, 3, 0.25)], [(1, 1.0), (2, 1.0), (3, 1.0)])
    assert len(found) == 1 and found["count"][0] == 3 and found["score"][0] == pytest.approx(3.75)


def test_separate_connections_start_people_but_not_on_the_last_limbs():
    last = len(ASSEMBLY_ORDER) - 1
    assert len(people([(0, 1, 2, 0.5), (0, 3, 4, 0.4)])) == 2
    assert len(people([(last, 1, 2, 0.5)])) == 0


def test_overlapping_people_stay_apart():
    found = people([(0, 1, 2, 0.5), (0, 3, 4, 0.4), (0, 1, 4, 0.1)])
    assert len(found) == 2 and found["count"].tolist() == [3, 2]
