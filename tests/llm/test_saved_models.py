"""Test model persistence with exact save/load round trips."""

from __future__ import annotations

import numpy as np
import pytest

from rooftree.llm.language import LanguageModel
from rooftree.llm.quality import QualityModel
from rooftree.llm.saved_models import load_model, save_model

WEIGHTS = np.random.default_rng(1).normal(size=2**12).astype(np.float32)
TERMS = np.array([3, 2**64 - 1], np.uint64)
BOUNDS = np.array([0, 2, 3])
HOLDERS = np.array([0, 1, 1], np.int32)
MODELS = [
    QualityModel(WEIGHTS, np.array([1.0, 3.0, 5.0]), np.array([-0.1, 2 / 3])),
    QualityModel(WEIGHTS, np.empty(0), np.empty(0)),
    LanguageModel(("en", "中"), TERMS, BOUNDS, HOLDERS, WEIGHTS[:3], 7.0, 5),
    LanguageModel((), TERMS[:0], BOUNDS[:1], HOLDERS[:0], WEIGHTS[:0], 7.0, 5),
]


@pytest.mark.parametrize("model", MODELS)
def test_round_trip_preserves_model(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path / "model"))
    loaded = load_model(spark, type(model), str(tmp_path / "model"))
    for name, value in vars(model).items():
        assert type(getattr(loaded, name)) is type(value)
        np.testing.assert_array_equal(getattr(loaded, name), value, strict=True)


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    path = str(tmp_path / "model")
    save_model(spark, MODELS[0], path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_model(spark, MODELS[2], path)
    with pytest.raises(ValueError, match="no LanguageModel"):
        load_model(spark, LanguageModel, path)
