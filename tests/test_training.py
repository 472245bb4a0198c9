"""Per-team forest training over a small search: outputs, consistency and resuming."""

import os
import uuid

from pyspark.sql import functions as F

from downfield.config import PLAY_KEY
from downfield.functions.flags import with_situation_flags
from downfield.operators import encoding
from downfield.plans.features import combined_plays
from downfield.plans.scoring import scoring_rows


def test_scored_rows_are_encoded_as_for_training(spark, small_dir):
    plays = with_situation_flags(combined_plays(spark, small_dir).filter(F.col("posteam").isNotNull()))
    layout = encoding.indicator_layout(encoding.vocabulary(plays))
    trained = encoding.design_matrix(plays, layout).select(*PLAY_KEY, "features")
    scored = scoring_rows(plays, encoding.feature_names(layout), lambda name: F.col(name).cast("double")).select(*PLAY_KEY, "features")
    assert trained.count() == scored.count() and trained.exceptAll(scored).isEmpty()
    # Looking for every numeric feature's name in every column took most of the time.
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "= ydstogo)" not in plan
