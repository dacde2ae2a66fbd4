"""Column names, model codes and explicit schemas for the business data."""

KEY = "business_id"
LABEL = "high_rating"
RATING = "stars"

# Business IDs may be duplicated or missing in an export, so prepared tables use a surrogate key.
RECORD_KEY = "record_id"

# Columns that assign a row to a dataset split or cross-validation fold.
SPLIT = "split"
FOLD = "fold"

# The encoded feature array used as input by every model.
FEATURES = "features"

ATTRIBUTE_PREFIX = "attr_"
TAG_PREFIX = "cat_"

LOCATION_FIELDS = ("city", "state")
NUMERIC_FIELDS = ("review_count", "is_open", "latitude", "longitude")
NESTED_FIELDS = ("attributes", "hours")
RECORD_FIELDS = (
    KEY,
    *LOCATION_FIELDS,
    *NUMERIC_FIELDS,
    RATING,
    "categories",
    *NESTED_FIELDS,
)
SCHEDULE_FEATURES = ("num_days_open", "avg_open_hours", "weekend_open")

# Attribute keys extracted as flag features by default.
MODELLED_ATTRIBUTES = (
    "RestaurantsDelivery",
    "RestaurantsTakeOut",
    "RestaurantsReservations",
    "OutdoorSeating",
    "RestaurantsGoodForGroups",
    "BikeParking",
    "GoodForKids",
    "BusinessAcceptsCreditCards",
)

# Model codes, as they appear in prediction logs, what-if requests and stored models.
LOGISTIC = "logreg"
TREE = "dt"
FOREST = "rf"
BOOSTED = "xgb"
NETWORK = "mlp"
MODEL_CODES = (LOGISTIC, TREE, FOREST, BOOSTED, NETWORK)
TREE_CODES = (TREE, FOREST, BOOSTED)
ENSEMBLE_CODES = (FOREST, BOOSTED)

EXPORT_LINE_SCHEMA = (
    "line_id bigint, file_name string, exported_at timestamp, line string"
)
PREDICTION_LOG_SCHEMA = (
    "score_id bigint, business_id string, model string, p double, logit double, "
    "scored_at timestamp"
)
SCENARIO_SCHEMA = (
    "scenario_id bigint, requested_at timestamp, model string, state string, city string, "
    "review_count double, num_days_open double, avg_open_hours double, is_open double, "
    "weekend_open double, "
    + ", ".join(
        f"{ATTRIBUTE_PREFIX}{name.lower()} double" for name in MODELLED_ATTRIBUTES
    )
)
