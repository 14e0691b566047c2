"""Table and model names for batch job outputs, and the procedure names used in log entries."""

FEATURES_TABLE = "enriched"
ANOMALIES_TABLE = "anomalies"
METRICS_TABLE = "metrics"
REPORT_TABLE = "report"
RUN_LOG_TABLE = "run_log"
RETRAIN_LOG_TABLE = "retrain_log"

EXPORTED_SCORES_TABLE = "exported_scores"
REJECTED_LINES_TABLE = "rejected_lines"
CURRENT_SCORES_TABLE = "current_scores"
NULL_KEY_SCORES_TABLE = "keyless_scores"

# Stored with the feature table so that deliveries can be applied without scanning the full history.
TERM_SUMS_TABLE = "term_sums"
SOURCE_FILES_TABLE = "source_files"

SIMPLE_MODEL = "simple_forecast_model"
PRODUCTION_MODEL = "production_forecast_model"

FULL_REFRESH = "complete_pipeline"
BASIC_REFRESH = "simplified_pipeline"
RETRAINING = "simple_retrain_models"
