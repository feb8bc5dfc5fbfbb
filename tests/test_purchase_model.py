"""The purchase model ranks users that it was not fitted on."""

from wayline.plans.scoring import holdout_aucs


def test_each_held_out_fifth_is_ranked(spark, sf001):
    found = holdout_aucs(spark, sf001)
    assert len(found) == 5 and min(found) >= 0.65, found
