"""JSON serialization of a model's architecture, features and tasks, for saving alongside its weights."""

import sys
from collections.abc import Mapping
from dataclasses import fields, is_dataclass
from importlib import import_module

from clicktable.features import DenseFeature, EmbeddedFeature
from clicktable.models.base import Model, Task

_SERIALIZABLE_TYPES = (Model, Task, DenseFeature, EmbeddedFeature)


def serialize(value):
    """Convert a model to JSON values. Classes and functions, such as custom activations, are stored by name."""
    if is_dataclass(value):
        field_values = {
            field.name: serialize(getattr(value, field.name)) for field in fields(value)
        }
        return {"class": _qualified_name(type(value)), "fields": field_values}
    if isinstance(value, Mapping):
        return {"entries": {key: serialize(entry) for key, entry in value.items()}}
    if isinstance(value, (list, tuple)):
        return [serialize(item) for item in value]
    return {"function": _qualified_name(value)} if callable(value) else value


def deserialize(config):
    """Rebuild a model from ``serialize`` output. User modules are never imported here; import them first."""
    if isinstance(config, list):
        return [deserialize(item) for item in config]
    if not isinstance(config, dict):
        return config
    if "entries" in config:
        return {key: deserialize(entry) for key, entry in config["entries"].items()}
    if "function" in config:
        return _resolve_name(config["function"])
    cls = _resolve_name(config["class"])
    if not (isinstance(cls, type) and issubclass(cls, _SERIALIZABLE_TYPES)):
        raise ValueError(f"{config['class']} is no model, task or feature")
    return cls(**{name: deserialize(value) for name, value in config["fields"].items()})


def _qualified_name(obj) -> str:
    return f"{obj.__module__}:{getattr(obj, '__qualname__', '')}"


def _resolve_name(qualified_name: str):
    module, member = qualified_name.split(":")
    is_internal = module.startswith(f"{__package__}.")
    obj = getattr(
        import_module(module) if is_internal else sys.modules.get(module), member, None
    )
    if obj is None:
        raise ValueError(
            f"the saved model needs {member!r} at the top of the module {module!r}; import that first"
        )
    return obj
