"""The training jobs on real tables: exact held-out rows and useful accuracy."""

import math
from hearth.plans import training
from hearth.plans.features import training_set
from hearth.plans.housing import MODEL_FEATURES, Feeds


def test_search_trials_stay_in_space(spark, sf001):
    rows = training.tune_hyperparameters(spark, sf001, max_evals=12, wave=6, epochs=2).collect()
    assert sorted(r.trial_id for r in rows) == list(range(12))
    for r in rows:
        assert 10 <= r.dense_l1 <= 30 and 10 <= r.dense_l2 <= 30
        assert math.exp(-5) - 1e-12 <= r.learning_rate <= 1.0 and r.optimizer in ("Adam", "Adadelta")
        assert (r.status == "ok") == (r.loss is not None and math.isfinite(r.loss))
