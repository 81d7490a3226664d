"""Build the models and publish them to their warehouse layers."""

import logging
import threading
from collections.abc import Collection
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.money import EURO_TYPE, euros_or_zero
from storemart.incremental.merge import MergeWindow, refresh_orders
from storemart.models.graph import (
    MODELS,
    Model,
    Models,
    resolve_model_selection,
    upstream,
)
from storemart.operators.joins import union_all
from storemart.schemas import RAW_SCHEMAS
from storemart.session import run_concurrently, submit
from storemart.sources.tables import RawTables
from storemart.warehouse.layers import Warehouse
from storemart.warehouse.table import LOADED_AT, with_load_timestamp

_LOG = logging.getLogger(__name__)
_TIMESTAMPED_LAYERS = ("marts", "reporting")


@dataclass(frozen=True)
class BuildOptions:
    """Options for a build. `select` lists the layers or models to publish.

    Unselected upstream tables are read from the warehouse, or computed on the fly if
    `compute_upstream` is set. `full_refresh` rebuilds the order fact table instead of merging the
    orders in `window` into it.
    """

    select: Collection[str] = tuple(MODELS)
    full_refresh: bool = False
    window: MergeWindow = field(default_factory=MergeWindow)
    compute_upstream: bool = False


class PublishedModels(Models):
    """Models read from a warehouse. Accessing a table that was never built raises an error."""

    def __init__(self, warehouse: Warehouse, raw: RawTables, as_of: date):
        super().__init__(raw.frames.__getitem__, as_of)
        self._warehouse, self._raw = warehouse, raw

    def register(self) -> None:
        """Register the views and stored tables in a catalog that does not yet contain them."""
        for model in MODELS.values():
            if model.materialized == "view":
                _publish_view(model, self._warehouse, self._raw, self.as_of)
            else:
                self._warehouse.table(model.table).register()

    def __missing__(self, name: str) -> DataFrame:
        if name not in MODELS or MODELS[name].materialized == "view":
            return super().__missing__(name)
        stored_df = self._warehouse.table(MODELS[name].table).read()
        return self.setdefault(name, stored_df.drop(LOADED_AT))


class BuildError(RuntimeError):
    """Raised when models fail. Failed and skipped downstream models keep their existing tables."""

    def __init__(self, failed: dict[str, BaseException], skipped: list[str]):
        super().__init__(
            f"failed: {', '.join(failed)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed = failed
        self.skipped = skipped


def build_models(
    warehouse: Warehouse,
    raw: RawTables,
    as_of: date,
    options: BuildOptions | None = None,
) -> Models:
    """Publish each selected model as soon as its inputs are ready, and return the published models.

    A failure blocks only downstream models, and is raised after the other builds finish. Every
    table is updated atomically, so an interrupted run is safe to retry. The warehouse's target
    limits how many models are built concurrently.
    """
    options = options or BuildOptions()
    selected = resolve_model_selection(options.select)
    semaphore = threading.Semaphore(warehouse.threads)
    sources = RAW_SCHEMAS.keys() & set().union(*map(upstream, selected))
    run_concurrently([partial(raw.verify, source) for source in sorted(sources)])
    if options.compute_upstream:
        models = Models.over(raw.frames, as_of)
    else:
        models = PublishedModels(warehouse, raw, as_of)
        # Fail fast on a missing upstream table, before anything is written.
        inputs = {source for name in selected for source in MODELS[name].inputs}
        models |= {name: models[name] for name in inputs.difference(selected)}

    def build_model(name: str, upstream_futures: list[Future[bool]]) -> bool:
        if any(
            future.exception() or not future.result() for future in upstream_futures
        ):
            return False
        with semaphore:
            models[name] = _publish(MODELS[name], warehouse, raw, models, options)
        _LOG.info("published %s", name)
        return True

    futures: dict[str, Future[bool]] = {}
    with ThreadPoolExecutor(len(MODELS)) as pool:
        for name in selected:
            upstream_futures = [
                futures[source] for source in upstream(name) & futures.keys()
            ]
            futures[name] = submit(pool, partial(build_model, name, upstream_futures))

    if failed := {
        name: error for name, future in futures.items() if (error := future.exception())
    }:
        skipped = [
            name
            for name in futures
            if name not in failed and not futures[name].result()
        ]
        raise BuildError(failed, skipped) from next(iter(failed.values()))
    return models


def summarise_build(
    warehouse: Warehouse, models: Models, names: Collection[str] = tuple(MODELS)
) -> DataFrame:
    """Return the schema name, materialisation, row count and total amount of each named model."""

    def summarise_model(name: str) -> DataFrame:
        model = MODELS[name]
        amount = (
            euros_or_zero(F.sum(model.amount))
            if model.amount
            else F.lit(None).cast(EURO_TYPE)
        )
        return models[name].agg(
            F.lit(name).alias("model"),
            F.lit(warehouse.schema_name(model.table.layer)).alias("schema_name"),
            F.lit(model.materialized).alias("materialized"),
            F.count("*").alias("row_count"),
            amount.alias("amount"),
        )

    return union_all(map(summarise_model, names))


def _publish(
    model: Model,
    warehouse: Warehouse,
    raw: RawTables,
    models: Models,
    options: BuildOptions,
) -> DataFrame:
    spec = model.table
    if model.materialized == "view":
        _publish_view(model, warehouse, raw, models.as_of)
        return models[spec.name]
    table = warehouse.table(spec)
    if model.materialized == "incremental" and not options.full_refresh:
        refresh_orders(
            table, *(models[source] for source in model.inputs), options.window
        )
    else:
        df = models.compute(spec.name)
        table.overwrite(
            with_load_timestamp(df) if spec.layer in _TIMESTAMPED_LAYERS else df
        )
    return table.read().drop(LOADED_AT)


def _publish_view(
    model: Model, warehouse: Warehouse, raw: RawTables, as_of: date
) -> None:
    query = model.compute.view_query(raw.relations[model.inputs[0]], as_of)
    warehouse.publish_view(model.table, query)
