"""Tests that the code generated for per-site scoring can be JIT-compiled."""

import re

from gustline.models.per_site import with_site_prediction
from gustline.plans.modelling import train_site_models
from gustline.queries import inputs
from gustline.sources.scratch import materialize
from tests.support import override_spark_conf

MAX_JIT_METHOD_BYTES = 8000


def test_generated_methods_stay_within_jit_size_limit(
    spark, odd_folder, tmp_path, capsys
):
    train_df = materialize(inputs.train(spark, odd_folder))
    models_df = train_site_models(spark, train_df, str(tmp_path))["models"]
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        with_site_prediction(train_df, models_df).select("prediction").explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= MAX_JIT_METHOD_BYTES
    )
