"""Temporary output locations for queries that run a job."""

from stowline.model.dataset import TrainingDataset
from stowline.model.forest import PlacementModel
from stowline.model.store import load_model, save_model
from stowline.sources.scratch import create_scratch_dir
from stowline.sources.tables import Tables
from stowline.sources.written import VersionedTable, open_ledger


def create_scratch_ledger(tables: Tables) -> VersionedTable:
    """Create a temporary ledger initialized with a copy of the receipts."""
    return open_ledger(create_scratch_dir(tables.spark, "ledger"), tables.receipts)


def create_scratch_model_dir(tables: Tables) -> str:
    """Train and save a model in a new directory, which stays empty if there is no training data."""
    model_dir = create_scratch_dir(tables.spark, "model")
    model = PlacementModel.fit(TrainingDataset.prepare(tables))
    if model.forest is not None:
        save_model(tables.spark, model, model_dir)
    return model_dir


def save_and_reload_model(
    tables: Tables, model: PlacementModel, model_dir: str = ""
) -> PlacementModel:
    """Save the model and load it back. A model that had no training data is returned unchanged."""
    if model.forest is None:
        return model
    model_dir = model_dir or create_scratch_dir(tables.spark, "model")
    save_model(tables.spark, model, model_dir)
    return load_model(tables.spark, model_dir)
