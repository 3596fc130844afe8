"""Names of the tables and documents that the stages write to the output folder."""

CLEAN = "transactions_clean"
QUALITY_REPORT = "data_quality_report.json"
PULLED = "pulled_records"
UNMERGED_PULLS = "pulls_without_id"

ENRICHED = "transactions_enriched"
USERS = "user_features"
USER_MEASURES = "user_measures"
DICTIONARY = "feature_dictionary"
FEASIBILITY = "demographic_feasibility"
FEATURE_META = "feature_meta.json"

MODEL = "segment_model"
SEGMENTS = "user_segments"
SEGMENT_PROFILES = "segment_profiles.json"

RESULTS = "analysis_results.json"
PROMO_SOURCES = "merchant_promo_source"
MAP_SAMPLE = "map_sample"
METHODOLOGY = "methodology.json"

PROGRESS = "progress.json"
