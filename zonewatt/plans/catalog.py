"""Catalog of the queries, reports, monitors and models that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from zonewatt.models.anomalies import score_anomalies
from zonewatt.models.clusters import cluster_zones
from zonewatt.models.estimates import backtest_estimate_classifier
from zonewatt.models.forecast import backtest_load_forecast
from zonewatt.models.fossil_response import fit_fossil_response
from zonewatt.plans import (
    grid,
    ingest,
    messages,
    models,
    readings,
    steps,
    stores,
    streams,
)
from zonewatt.reports import (
    borders,
    dashboard,
    delivery,
    fuels,
    load,
    network,
    polling,
    quality,
    sketches,
)
from zonewatt.streaming import closed_hours, current, findings


def _collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _collect_public_functions(
    ingest, messages, stores, streams, readings, grid, models, steps
)
REPORTS = _collect_public_functions(
    dashboard, fuels, load, borders, network, polling, delivery, quality, sketches
)
MONITORS = _collect_public_functions(current, closed_hours, findings)
MODELS = {
    "forecast": lambda readings: backtest_load_forecast(readings).forecasts,
    "anomalies": score_anomalies,
    "families": cluster_zones,
    "estimates": lambda snapshots: backtest_estimate_classifier(snapshots).predictions,
    "fossil_response": fit_fossil_response,
}
