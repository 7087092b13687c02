"""Declared schemas of the four input tables; nothing is inferred on read."""

from pyspark.sql import types as T

AD_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

ADS = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("ad_platform", T.StringType()),
    T.StructField("ad_type", T.StringType()),
    T.StructField("target_gender", T.StringType()),
    T.StructField("target_age_group", T.StringType()),
    T.StructField("target_interests", T.StringType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("duration_days", T.IntegerType()),
    T.StructField("total_budget", T.DecimalType(18, 2)),
])

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_gender", T.StringType()),
    T.StructField("user_age", T.IntegerType()),
    T.StructField("interests", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("registered_at", T.TimestampNTZType()),
])

CLEAN_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

INPUTS = {"ad_events": AD_EVENTS, "ads": ADS, "campaigns": CAMPAIGNS, "users": USERS}

# The six event types of the funnel, in their canonical spelling.
EVENT_TYPES = ["Impression", "Click", "Purchase", "Comment", "Like", "Share"]
# Event types that count as clicks (a purchase is also a click) and as engagements.
CLICK_TYPES = ["Click", "Purchase"]
ENGAGEMENT_TYPES = ["Comment", "Like", "Share"]
# English weekday names, Monday first, as the weekday index 0..6 uses them.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
