"""Run configuration: inputs, output folder and settings."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from paystrata.settings import DEFAULTS, Settings
from paystrata.sources.inputs import Inputs


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a single pipeline run.

    If a ``saved_model`` folder is set, the segment stage applies that model instead of fitting a new one.

    ``restates`` is the output folder of a previous run with the same inputs and settings. If set, the clean stage
    starts from that run's clean table and cleans only the records from the later pulls.
    """

    inputs: Inputs
    output: str
    saved_model: str | None = None
    settings: Settings = DEFAULTS
    restates: str | None = None


def load_settings(path: str | Path, base: Settings = DEFAULTS) -> Settings:
    """Return ``base`` overridden with the settings in a config file. The file may omit the inputs and output."""
    values = _read(Path(path))
    return base.override(
        {
            name: values[name]
            for name in values.keys() - {"inputs", "output", "saved_model"}
        }
    )


def load_config(path: str | Path) -> RunConfig:
    """Load a config from JSON, or YAML if PyYAML is installed. Relative paths resolve against the file's folder."""
    path = Path(path).resolve()
    values = _read(path)

    def resolve_path(target: str | None) -> str | None:
        return target if not target or ":/" in target else str(path.parent / target)

    if not values.get("inputs") or not values.get("output"):
        raise ValueError(f"{path} must name the 'inputs' and the 'output' folder")
    inputs = Inputs(
        **{name: resolve_path(target) for name, target in values.pop("inputs").items()}
    )
    output = resolve_path(values.pop("output"))
    saved_model = resolve_path(values.pop("saved_model", None))
    return RunConfig(inputs, output, saved_model, DEFAULTS.override(values))


def _read(path: Path) -> dict[str, Any]:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "Reading YAML needs PyYAML; install it or write the configuration as JSON"
        ) from error
    return yaml.safe_load(text) or {}
