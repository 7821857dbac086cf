"""Sinks for writing examples, rejected rows, models and training histories."""

from slopewise.sinks.folders import OutputFolder, scratch_folder, shared_folder
from slopewise.sinks.keyed import KeyedTable
from slopewise.sinks.models import load_model, save_fits, save_models
from slopewise.sinks.quarantine import LoadedTables, set_aside
from slopewise.sinks.versioned import VersionedTable

__all__ = [
    "KeyedTable",
    "LoadedTables",
    "OutputFolder",
    "VersionedTable",
    "load_model",
    "save_fits",
    "save_models",
    "scratch_folder",
    "set_aside",
    "shared_folder",
]
