"""Schema definitions for the input tables and logs."""

PANEL = "dma_name string, term string, week date, rank bigint, score bigint"
DELIVERY = f"{PANEL}, refresh_date date"
EXPORT_LINES = "line_id bigint, file_name string, raw_line string"
MARKETS = "dma_id bigint, dma_name string"
BASKETS = "basket_id bigint, dma_name string, terms array<string>"

_LOG_ENTRY = "start_time timestamp, end_time timestamp, status string, message string"
RUN_LOG = f"pipeline_name string, step_name string, {_LOG_ENTRY}"
RETRAIN_LOG = f"procedure_name string, {_LOG_ENTRY}"

INPUT_TABLES = {
    "panel": DELIVERY,
    "panel_updates": DELIVERY,
    "panel_export": EXPORT_LINES,
    "markets": MARKETS,
    "baskets": BASKETS,
    "run_log": RUN_LOG,
    "retrain_log": RETRAIN_LOG,
}
