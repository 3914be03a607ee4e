"""Spark pipelines that load taxi trip landing files into validated Silver and aggregated Gold."""

from meterlake.errors import (
    DeclarationError,
    LandingError,
    MissingColumnsError,
    MissingFilesError,
    PublishError,
    ReconciliationError,
    UnavailableFormatError,
    UnmetExpectationsError,
)
from meterlake.operators.gold import hourly_passengers, monthly_amount
from meterlake.operators.silver import as_silver, rejected_rows, valid_trips
from meterlake.periods import Period
from meterlake.plans.incremental import refresh_changed
from meterlake.plans.refresh import (
    full_refresh,
    load_silver,
    refresh_folders,
    refresh_gold,
    refresh_silver,
    to_silver,
)
from meterlake.quality.expectations import Expectation, standard_expectations
from meterlake.session import create_session
from meterlake.sinks.catalog import CatalogTable, create_layer_schemas
from meterlake.sinks.folders import Folder
from meterlake.sinks.layers import Layers
from meterlake.sources.landing import (
    LandingFile,
    monthly_files,
    normalize,
    read_landing,
)

__all__ = [
    "CatalogTable",
    "DeclarationError",
    "Expectation",
    "Folder",
    "LandingError",
    "LandingFile",
    "Layers",
    "MissingColumnsError",
    "MissingFilesError",
    "Period",
    "PublishError",
    "ReconciliationError",
    "UnavailableFormatError",
    "UnmetExpectationsError",
    "as_silver",
    "create_layer_schemas",
    "create_session",
    "full_refresh",
    "hourly_passengers",
    "load_silver",
    "monthly_amount",
    "monthly_files",
    "normalize",
    "read_landing",
    "refresh_changed",
    "refresh_folders",
    "refresh_gold",
    "refresh_silver",
    "rejected_rows",
    "standard_expectations",
    "to_silver",
    "valid_trips",
]
