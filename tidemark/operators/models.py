"""Per-series ARIMA models, represented as plain rows that can be stored and used for forecasting in SQL.

The packed series are distributed across tasks, each task fits candidate models for a batch of series at a time,
and the best model for each series is selected by AIC (Hyndman and Khandakar, 2008).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tidemark.functions.arrays import EMPTY_DOUBLE_ARRAY, array_mean, let
from tidemark.functions.columns import named_columns, named_struct
from tidemark.functions.statistics import gaussian_log_likelihood
from tidemark.kernels import arima, smoothing
from tidemark.kernels.blocks import map_blocks
from tidemark.operators.series import with_components
from tidemark.plans.layout import repartition_across_cores
from tidemark.plans.rows import create_literal_df, union_by_name

MIN_WEEKS = 5
# A residual variance below this is rounding error: the series is constant or a straight line.
ZERO_VARIANCE = 1e-16

# Stored with each model so later runs can detect changes to the series.
SERIES_HASH = "xxhash64(last_week, values)"

DIAGNOSTIC_COLUMNS = (
    "non_seasonal_p",
    "non_seasonal_d",
    "non_seasonal_q",
    "has_drift",
    "log_likelihood",
    "aic",
    "variance",
)

_CANDIDATES_SCHEMA = (
    "differences bigint, season array<double>, last_values array<double>, candidates array<struct<has_mean: boolean,"
    " mean: double, variance: double, ar: array<double>, ma: array<double>, last_residuals: array<double>,"
    " converged: boolean>>"
)
_NULL_COMPONENTS = "CAST(NULL AS ARRAY<STRUCT<score: DOUBLE, trend: DOUBLE, seasonal: DOUBLE, remainder: DOUBLE>>)"

# Statistics of a candidate ``fit``. The parameter count includes the coefficients, the variance and the mean, if any.
_ORDER = "(size(fit.ar) + size(fit.ma))"
_NUM_PARAMETERS = f"({_ORDER} + IF(fit.has_mean, 2, 1))"
_VARIANCE = f"IF(fit.variance < {ZERO_VARIANCE}, 0D, fit.variance)"
_LOG_LIKELIHOOD = gaussian_log_likelihood("n_obs - differences", _VARIANCE)
_AIC = f"2 * {_NUM_PARAMETERS} - 2 * {_LOG_LIKELIHOOD}"


@dataclass(frozen=True)
class ModelConfig:
    """Training configuration for a named set of models.

    ``p + q`` is searched from ``min_order`` to ``max_order``. A fixed ``order`` of ``(p, d, q)`` skips the search
    and seasonal adjustment. ``drift`` forces drift on or off when ``d`` is 1. ``decompose`` stores each series'
    components with its model. ``horizon`` is the default number of weeks to forecast.
    """

    name: str = "model"
    horizon: int = 12
    min_order: int = 0
    max_order: int = 2
    decompose: bool = False
    order: tuple[int, int, int] | None = None
    drift: bool | None = None

    def validate(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"{self.name!r} is not a valid model name: use letters, digits and '_'"
            )
        if self.horizon < 1:
            raise ValueError(f"{self.name}: the horizon must be at least one week")
        if not 0 <= self.min_order <= self.max_order:
            raise ValueError(
                f"{self.name}: no order lies between {self.min_order} and {self.max_order}"
            )
        if self.order and (min(self.order) < 0 or self.order[1] > 2):
            raise ValueError(
                f"{self.name}: {self.order} needs orders of 0 or more and at most two differences"
            )


GRID = (
    ModelConfig("model_baseline", decompose=True),
    ModelConfig("model_tuned_1", max_order=5, decompose=True),
    ModelConfig("model_tuned_2", horizon=8, min_order=1, decompose=True),
    ModelConfig("model_tuned_3", horizon=16),
)
GRID_NAMES = tuple(config.name for config in GRID)


def _map_series_blocks(
    series: DataFrame, compute: Callable, result_schema: str
) -> DataFrame:
    """Repartition the series across all cores and run ``compute`` per block, adding the ``result_schema`` columns."""
    return repartition_across_cores(series).mapInArrow(
        partial(map_blocks, compute=compute),
        f"{series.schema.toDDL()}, {result_schema}",
    )


def fit_candidates(
    series: DataFrame, max_order: int = 2, order: tuple[int, int, int] | None = None
) -> DataFrame:
    """Fit candidate models to each packed series, for every ``p + q`` up to ``max_order`` or for a fixed ``order``.

    Individual fits do not depend on ``max_order``, so any configuration within the searched range can reuse them.
    """
    if order:
        orders = [(p, q) for p in range(order[0] + 1) for q in range(order[2] + 1)]
    else:
        orders = [
            (p, total_order - p)
            for total_order in range(max_order + 1)
            for p in range(total_order + 1)
        ]
    fit_block = partial(
        arima.fit_candidates,
        orders=orders,
        differences=order[1] if order else None,
        seasonal=not order,
    )
    return _map_series_blocks(
        series.drop("filled", "scored_weeks", "first_week"),
        fit_block,
        _CANDIDATES_SCHEMA,
    )


def _best_candidate_expr(config: ModelConfig) -> str:
    """Return SQL that selects the lowest-AIC candidate allowed by ``config``."""
    predicates = ["fit.variance < double('inf')"]
    if config.order:
        predicates.append(
            f"size(fit.ar) = {config.order[0]} AND size(fit.ma) = {config.order[2]}"
        )
    else:
        predicates.append(
            f"{_ORDER} >= {config.min_order} AND {_ORDER} <= {config.max_order}"
        )
    if config.drift is not None:
        predicates.append(f"(differences != 1 OR fit.has_mean = {config.drift})")
    # A perfect fit has a null AIC, which sorts first; ties are broken by fewest parameters.
    sort_key = named_struct(aic=_AIC, parameters=_NUM_PARAMETERS, fit="fit")
    best_fit = f"array_min(transform(filter(candidates, fit -> {' AND '.join(predicates)}), fit -> {sort_key})).fit"
    return f"IF(n_obs < {MIN_WEEKS}, NULL, {best_fit})"


def select_models(
    candidates: DataFrame,
    configs: Sequence[ModelConfig],
    keys: Sequence[str] = ("term",),
) -> DataFrame:
    """Build the model table from ``fit_candidates`` output, with one row per configuration and series.

    A series that cannot be modelled keeps its row, with a null fit and the reason in ``error``. ``converged`` is
    false in the rare case that a fit was still improving at the estimator's iteration limit.
    """
    model_structs = [
        named_struct(
            model_name=f"'{config.name}'",
            horizon=f"{config.horizon}L",
            decompose=str(config.decompose),
            fit=_best_candidate_expr(config),
        )
        for config in configs
    ]
    error_expr = (
        f"CASE WHEN n_obs < {MIN_WEEKS} THEN concat('too short: ', n_obs, ' of the {MIN_WEEKS} weeks needed') "
        "WHEN fit IS NULL THEN 'no model of the requested order could be estimated' END"
    )
    decompose = any(config.decompose for config in configs)
    best_fits = (with_components(candidates) if decompose else candidates).selectExpr(
        "*", f"inline(array({', '.join(model_structs)}))"
    )
    return best_fits.selectExpr(
        "model_name",
        *keys,
        "horizon",
        "row_count",
        f"{SERIES_HASH} AS series_hash",
        "n_obs",
        "IF(fit IS NULL, NULL, bigint(size(fit.ar))) AS non_seasonal_p",
        "IF(fit IS NULL, NULL, differences) AS non_seasonal_d",
        "IF(fit IS NULL, NULL, bigint(size(fit.ma))) AS non_seasonal_q",
        "IF(fit IS NULL, NULL, fit.has_mean AND differences = 1) AS has_drift",
        f"{_LOG_LIKELIHOOD} AS log_likelihood",
        f"{_AIC} AS aic",
        f"{_VARIANCE} AS variance",
        f"{error_expr} AS error",
        "fit.converged",
        "fit.mean",
        "fit.ar",
        "fit.ma",
        "season",
        "last_week",
        "get(values, size(values) - 1) AS last_value",
        "IF(fit IS NULL, NULL, slice(last_values, 1, int(size(fit.ar) + differences))) AS last_values",
        "fit.last_residuals",
        f"{'IF(decompose, components, NULL)' if decompose else _NULL_COMPONENTS} AS components",
    )


def fit_grid(
    series: DataFrame,
    configs: Sequence[ModelConfig] = GRID,
    keys: Sequence[str] = ("term",),
) -> DataFrame:
    """Fit several configurations into one model table. Those without a fixed order share a single search."""
    configs_by_order: dict[tuple | None, list[ModelConfig]] = {}
    for config in configs:
        config.validate()
        configs_by_order.setdefault(config.order, []).append(config)
    return union_by_name(
        select_models(
            fit_candidates(series, max(config.max_order for config in group), order),
            group,
            keys,
        )
        for order, group in configs_by_order.items()
    )


def fit_series(
    series: DataFrame,
    config: ModelConfig = ModelConfig(),
    keys: Sequence[str] = ("term",),
) -> DataFrame:
    """Fit a single configuration and return its model table."""
    return fit_grid(series, [config], keys)


def fit_drift(series: DataFrame, keys: Sequence[str] = ("term",)) -> DataFrame:
    """Fit random walks with drift and return the model table. The closed-form solution needs no Python UDF."""
    first_diffs = (
        "transform(slice(values, 2, size(values)), (score, i) -> score - values[i])"
    )
    variance = array_mean("transform(changes, change -> pow(change - drift, 2))")
    fit = named_struct(
        has_mean="true",
        mean="drift",
        variance=variance,
        ar=EMPTY_DOUBLE_ARRAY,
        ma=EMPTY_DOUBLE_ARRAY,
        last_residuals=EMPTY_DOUBLE_ARRAY,
        converged="true",
    )
    candidates = series.selectExpr(
        "*",
        "1L AS differences",
        f"{EMPTY_DOUBLE_ARRAY} AS season",
        "array(0D) AS last_values",
        f"array({let('changes', first_diffs, let('drift', array_mean('changes'), fit))}) AS candidates",
    )
    return select_models(
        candidates, [ModelConfig("random_walk", order=(0, 1, 0), drift=True)], keys
    )


def fit_smoothing(series: DataFrame, keys: Sequence[str] = ("term",)) -> DataFrame:
    """Fit ARIMA(0,1,1) (exponential smoothing) at its global least-squares optimum and forecast one step ahead."""
    valid_series = series.filter(f"n_obs >= {MIN_WEEKS}").select(
        *keys, "n_obs", "values"
    )
    return _map_series_blocks(
        valid_series,
        smoothing.fit_theta,
        "theta double, variance double, residual double",
    ).selectExpr(
        *keys,
        "n_obs",
        "theta",
        "variance",
        "element_at(values, -1) + theta * residual AS forecast_value",
    )


def model_diagnostics(model: DataFrame, keys: Sequence[str] = ("term",)) -> DataFrame:
    """Return the order and fit statistics of each fitted series, with the model name and horizon."""
    return model.filter("error IS NULL").select(
        "model_name", *keys, "horizon", "n_obs", *DIAGNOSTIC_COLUMNS
    )


def evaluate_model(model: DataFrame, keys: Sequence[str] = ("term",)) -> DataFrame:
    """Return each series' length and either its fit statistics or the reason fitting failed."""
    return model.select(*keys, "n_obs", *DIAGNOSTIC_COLUMNS, "error")


def union_diagnostics(models: Iterable[DataFrame]) -> DataFrame:
    """Union the diagnostics of several models."""
    return union_by_name(model_diagnostics(model) for model in models)


def aggregate_per_model(
    rows: DataFrame, names: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate by ``model_name``, returning a row for each of ``names`` even if it has no input rows."""
    names_df = create_literal_df(
        rows.sparkSession, [(name,) for name in names], "model_name string"
    )
    return (
        union_by_name([rows, names_df])
        .groupBy("model_name")
        .agg(*named_columns(**aggregates))
    )


def rank_models(diagnostics: DataFrame, names: Sequence[str] = GRID_NAMES) -> DataFrame:
    """Rank the named configurations by mean AIC (lowest is best), with nulls last and ties broken by name."""
    # Decimal sums are independent of row order, so configurations with identical fits tie exactly.
    mean_aic = "double(avg(CAST(aic AS DECIMAL(24, 12))))"
    aic_by_model = aggregate_per_model(
        diagnostics, names, n_terms="count(n_obs)", avg_aic=mean_aic
    )
    ranked = "sort_array(collect_list(struct(avg_aic IS NULL AS unknown, avg_aic, model_name, n_terms)))"
    return (
        aic_by_model.agg(*named_columns(ranked=ranked))
        .selectExpr("posexplode(ranked) AS (place, entry)")
        .selectExpr(
            "entry.model_name", "entry.n_terms", "entry.avg_aic", "place = 0 AS is_best"
        )
    )
