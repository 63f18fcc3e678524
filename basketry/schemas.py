"""Declared schemas of the input and derived tables."""

from pyspark.sql import types as T

# The eight columns that identify an order line; repeats are judged on these.
LINE_COLUMNS = [
    "order_id", "customer_id", "order_date", "product_id",
    "category", "quantity", "unit_price", "region",
]

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

RAW_LINES = T.StructType([f for f in ORDER_LINES.fields if f.name in LINE_COLUMNS])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("value_tier", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("region", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
])

CLEAN_LINES = T.StructType(RAW_LINES.fields + [
    T.StructField("is_return", T.BooleanType()),
    T.StructField("line_revenue", T.DoubleType()),
    T.StructField("order_year_month", T.StringType()),
])

# Behaviour features of one customer as of an observation date.
FEATURE_COLUMNS = [
    "customer_id", "value_tier", "signup_date", "region", "last_purchase",
    "first_purchase", "frequency", "monetary", "avg_basket_value", "n_categories",
    "n_line_items", "recency_days", "tenure_days", "purchase_span_days",
    "purchase_rate", "n_returns", "return_rate", "spend_last_30d",
    "spend_trend_ratio",
]
SCORE_COLUMNS = ["is_churned", "R_score", "F_score", "M_score", "RFM_score"]

# Features used for clustering customers.
CLUSTER_FEATURES = [
    "recency_days", "frequency", "monetary", "avg_basket_value",
    "purchase_rate", "n_categories", "return_rate", "spend_trend_ratio",
]

# Numeric churn-model inputs; recency_days is left out on purpose because the
# panel's eligibility rule is defined on it.
CHURN_NUMERIC_FEATURES = [
    "frequency", "monetary", "avg_basket_value", "n_categories", "n_line_items",
    "tenure_days", "purchase_rate", "return_rate", "spend_last_30d",
    "spend_trend_ratio", "n_returns",
]
CHURN_CATEGORICAL_FEATURES = ["value_tier", "region"]
