"""The model DAG: inputs, target table and materialisation for each of the eleven models."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storemart.defaults import AS_OF
from storemart.models import intermediate, marts, reports, staging
from storemart.models.descriptions import MODEL_DESCRIPTIONS, column_descriptions
from storemart.sources.tables import read_table
from storemart.warehouse.table import TableSpec


@dataclass(frozen=True)
class Model:
    """A model definition.

    `compute` takes the DataFrames for `inputs`, plus the as-of date if `needs_as_of` is set.
    `amount` names the monetary column totalled in the build summary.
    """

    table: TableSpec
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    materialized: str = "table"
    needs_as_of: bool = False
    amount: str | None = None


def _build_table_spec(layer: str, name: str, **layout: str) -> TableSpec:
    description = MODEL_DESCRIPTIONS[name]
    columns = column_descriptions(name)
    return TableSpec(
        layer, name, description=description, column_descriptions=columns, **layout
    )


def _build_staging_model(
    name: str, spec: staging.StagingSpec, amount: str | None = None
) -> Model:
    return Model(
        _build_table_spec("staging", name), spec, (spec.source,), "view", True, amount
    )


FCT_ORDERS = _build_table_spec(
    "marts", "fct_orders", dated_by="order_date", sorted_by="order_id"
)

# In dependency order.
MODELS = {
    model.table.name: model
    for model in (
        _build_staging_model("stg_orders", staging.stg_orders),
        _build_staging_model(
            "stg_order_items", staging.stg_order_items, amount="line_total"
        ),
        _build_staging_model("stg_customers", staging.stg_customers),
        _build_staging_model("stg_products", staging.stg_products),
        Model(
            _build_table_spec("intermediate", "int_order_items_enriched"),
            intermediate.int_order_items_enriched,
            ("stg_order_items", "stg_orders", "stg_products"),
            amount="line_total",
        ),
        Model(
            _build_table_spec("intermediate", "int_customer_orders"),
            intermediate.int_customer_orders,
            ("stg_orders", "stg_order_items"),
            needs_as_of=True,
            amount="total_revenue",
        ),
        Model(
            FCT_ORDERS,
            marts.fct_orders,
            ("stg_orders", "stg_order_items"),
            materialized="incremental",
            amount="total_amount",
        ),
        Model(
            # Always fully overwritten, so date partitioning would add a shuffle and save no writes.
            _build_table_spec("marts", "fct_order_items"),
            marts.fct_order_items,
            ("int_order_items_enriched",),
            amount="line_total",
        ),
        Model(
            _build_table_spec("marts", "dim_customers"),
            marts.dim_customers,
            ("stg_customers", "int_customer_orders"),
            amount="total_revenue",
        ),
        Model(
            _build_table_spec("marts", "dim_products"),
            marts.dim_products,
            ("stg_products", "int_order_items_enriched"),
        ),
        Model(
            _build_table_spec("reporting", "rpt_daily_revenue"),
            reports.rpt_daily_revenue,
            ("fct_order_items",),
            amount="total_revenue",
        ),
    )
}

# The reporting layer has its own schema, but selecting "marts" includes it too.
LAYER_SELECTIONS = {
    "staging": ("staging",),
    "intermediate": ("intermediate",),
    "marts": ("marts", "reporting"),
    "reporting": ("reporting",),
}


class Models(dict[str, DataFrame]):
    """A lazy mapping from raw table and model names to DataFrames.

    A missing model is planned from its inputs on first access, so Catalyst sees a single logical
    plan from the raw tables to any downstream query.
    """

    def __init__(self, read_raw: Callable[[str], DataFrame], as_of: date):
        super().__init__()
        self.as_of = as_of
        self._read_raw = read_raw

    @classmethod
    def over(cls, raw_tables: Mapping[str, DataFrame], as_of: date) -> "Models":
        """Create models backed by the given raw tables."""
        return cls(raw_tables.__getitem__, as_of)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, as_of: date = AS_OF
    ) -> "Models":
        """Create models backed by the raw tables in `data_dir`."""
        return cls(lambda name: read_table(spark, data_dir, name), as_of)

    def compute(self, name: str) -> DataFrame:
        """Build a new DataFrame for the named model from its inputs."""
        model = MODELS[name]
        inputs = [self[source] for source in model.inputs]
        return (
            model.compute(*inputs, self.as_of)
            if model.needs_as_of
            else model.compute(*inputs)
        )

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(
            name, self.compute(name) if name in MODELS else self._read_raw(name)
        )


def upstream(name: str) -> set[str]:
    """Return all models and raw tables that a model depends on, directly or transitively."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return set(inputs).union(*map(upstream, inputs))


def resolve_model_selection(selection: Iterable[str]) -> list[str]:
    """Resolve a selection of layers and models to model names, in dependency order."""
    names = set(selection)
    if unknown := names - MODELS.keys() - LAYER_SELECTIONS.keys():
        raise ValueError(f"unknown models or layers: {', '.join(sorted(unknown))}")
    layers = {layer for name in names for layer in LAYER_SELECTIONS.get(name, ())}
    return [
        name
        for name, model in MODELS.items()
        if name in names or model.table.layer in layers
    ]
