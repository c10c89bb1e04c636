"""Tests for loading and validating settings files."""

import json
from pathlib import Path

import pytest

from gustline.errors import ConfigurationError
from gustline.features import Lags
from gustline.operators.clipping import CLIP_METHODS
from gustline.plans.chain import resolve_feature_columns
from gustline.settings import Settings, serialize_settings, load_settings

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "examples" / "settings.toml"


@pytest.fixture
def load(tmp_path):
    def load_from_text(text):
        (tmp_path / "settings.toml").write_text(text)
        return load_settings(tmp_path / "settings.toml")

    return load_from_text


def test_empty_file_loads_defaults(load):
    assert load("") == Settings()


def test_example_differs_from_defaults_only_in_expected_sections():
    example = load_settings(EXAMPLE_SETTINGS_PATH)
    defaults = Settings()
    overridden = [
        name
        for name, section in serialize_settings(example).items()
        if section != serialize_settings(defaults)[name]
    ]
    assert overridden == ["features", "exploration", "model"]
    assert Lags("ws", (3, 6, 24)) in example.features.features


def test_tuning_grid_accepts_list_or_log_spaced_range(load):
    tuning = load(
        "[tuning]\nalphas = { first = -1, last = 1, count = 3 }\nfactors = [1, 0.5]"
    ).tuning
    assert tuning.candidates == [
        (factor, alpha) for factor in (0.5, 1.0) for alpha in (0.1, 1.0, 10.0)
    ]


def test_plugins_register_operations_by_name(load):
    text = 'plugins = ["gustline.queries.extensions"]\nclip.method = "three_sigma"\n'
    settings = load(
        text + 'features.features = [{ kind = "slope", column = "ws", rows = 2 }]'
    )
    assert (settings.clip.method, settings.features.warmup) == ("three_sigma", 2)
    with pytest.raises(ConfigurationError, match="already"):
        CLIP_METHODS.register("three_sigma")(print)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("[clipping]", "unknown key in settings: clipping"),
        ('clip.method = "sigma"', "unknown clip method: sigma"),
        ('clip.lower = "low"', "settings.clip.lower can't be 'low'"),
        ("clip.lower = 0.99", "lower <= upper"),
        ("model.seed = true", "settings.model.seed can't be True"),
        ('reduction.all_hours = ["fresh", "average"]', "only one strategy"),
        ('features.features = [{ kind = "fourier" }]', "unknown feature kind"),
        ('features.features = [{ kind = "lags" }]', "column"),
        ('exploration.sections = ["pie"]', "unknown report section"),
        ("tuning.alphas = []", "grid is empty"),
        ('plugins = ["no_such_module"]', "no_such_module"),
        ("[clip", "settings.toml"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(load, text, message):
    with pytest.raises(ConfigurationError, match=message):
        load(text)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ('reduction.all_hours = ["average"]', "wd before it exists"),
        ('reduction.scope = "site"', "one row per hour"),
        ('features.drop = ["wp"]', "can't do without wp"),
    ],
)
def test_rejects_incompatible_sections(spark, load, text, message):
    with pytest.raises(ConfigurationError, match=message):
        resolve_feature_columns(spark, load(text))


def test_serialized_settings_round_trip_through_json():
    assert json.loads(json.dumps(serialize_settings(Settings()))) == serialize_settings(
        Settings()
    )
