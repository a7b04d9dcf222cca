"""Fixed schemas for every dataset the library reads or writes.

All fields are nullable. Measures on the wire are narrowed to 32-bit floats, as
the ingest declares them; derived statistics are doubles.
"""

from pyspark.sql import types as T

# The trajectory log, by header name. A log may carry more columns; readers
# select these by name and ignore the rest.
LOG = T.StructType(
    [
        T.StructField("name", T.LongType()),
        T.StructField("dn", T.LongType()),
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("link", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)

# One position message as it travels on the topic; time is still text.
WIRE_EVENT = T.StructType(
    [
        T.StructField("name", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("position", T.FloatType()),
        T.StructField("spacing", T.FloatType()),
        T.StructField("speed", T.FloatType()),
    ]
)

EVENT_FIELDS = [f.name for f in WIRE_EVENT.fields]

# A decoded position with its parsed event time.
POSITION = T.StructType(
    [f if f.name != "time" else T.StructField("time", T.TimestampType()) for f in WIRE_EVENT.fields]
)

# Stored raw positions carry a document id in front.
RAW_POSITION = T.StructType([T.StructField("doc_id", T.StringType())] + POSITION.fields)

# Link statistics, keyed by (time, link).
LINK_STATS = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("link", T.StringType()),
        T.StructField("vcount", T.LongType()),
        T.StructField("vspeed", T.DoubleType()),
    ]
)

STORED_LINK_STATS = T.StructType([T.StructField("doc_id", T.StringType())] + LINK_STATS.fields)

# Messages as read from the position topic: where they sit and what they say.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The road network.
ROAD_LINK = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("from_node", T.StringType()),
        T.StructField("to_node", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("free_flow_speed", T.DoubleType()),
        T.StructField("jam_density", T.DoubleType()),
        T.StructField("lanes", T.IntegerType()),
        T.StructField("signal_group", T.IntegerType()),
    ]
)

# A stretch of time in which a link is congested.
EPISODE = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("cells", T.LongType()),
        T.StructField("min_vspeed", T.DoubleType()),
    ]
)

# Statistics that can be added up: a mean speed is the sum over the number.
LINK_SUMS = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("link", T.StringType()),
        T.StructField("vcount", T.LongType()),
        T.StructField("speed_sum", T.DoubleType()),
        T.StructField("speeds", T.LongType()),
    ]
)
