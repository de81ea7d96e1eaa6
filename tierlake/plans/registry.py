"""Registry of datasets that can be selected on the command line."""

from tierlake.plans.dataset import Dataset
from tierlake.plans.events import EVENTS
from tierlake.plans.trips import TRIPS

DATASETS = {dataset.name: dataset for dataset in (TRIPS, EVENTS)}


def get_dataset(name: str) -> Dataset:
    """Look up a registered dataset definition by name."""
    if name not in DATASETS:
        raise ValueError(f"Unknown dataset '{name}'; known are {', '.join(DATASETS)}")
    return DATASETS[name]
