"""Record schemas of the feeds, as the stream job declares them.

Measures are 32-bit floats and times are timestamps; every field is nullable.
"""

from pyspark.sql import types as T

READING = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("light_level", T.FloatType()),
])

CO2 = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("co2", T.FloatType()),
])

HUMIDITY = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("humidity", T.FloatType()),
    T.StructField("humidity_ratio", T.FloatType()),
])

TEMPERATURE = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("temperature", T.FloatType()),
])

# Both push records in one, so one parse serves humidity and CO2 bodies.
PUSH_EITHER = T.StructType(HUMIDITY.fields + [T.StructField("co2", T.FloatType())])

# Light as the stream job declares it: room_id plus one nested reading.
LIGHT = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("measurements", READING),
])

# Light as the producers send it: older devices use room/measurement.
LIGHT_ENVELOPE = T.StructType([
    T.StructField("room", T.StringType()),
    T.StructField("measurement", READING),
])

# Both light spellings in one record, so one parse serves either producer.
LIGHT_EITHER = T.StructType(LIGHT.fields + LIGHT_ENVELOPE.fields)

# A light poll response: a room's recent history, oldest first, or an error.
LIGHT_POLL = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("measurements", T.ArrayType(READING)),
    T.StructField("error", T.StringType()),
])

# The seven merged columns, in output order.
MERGED = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Humidity", T.FloatType()),
    T.StructField("Light", T.FloatType()),
    T.StructField("CO2", T.FloatType()),
    T.StructField("HumidityRatio", T.FloatType()),
    T.StructField("room_id", T.StringType()),
])
MERGED_COLUMNS = [f.name for f in MERGED.fields]

# Feature columns of the occupancy model, in training-file order.
FEATURES = ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]

TRAINING = T.StructType([
    T.StructField("date", T.TimestampType()),
    *[T.StructField(name, T.DoubleType()) for name in FEATURES],
    T.StructField("Occupancy", T.IntegerType()),
])

# Header of a temperature snapshot CSV; the first (index) cell is empty.
SNAPSHOT_HEADER = ",timestamp,room_id,temperature"

# Measurement CSV columns; files may list them in any order.
MEASUREMENT_COLUMNS = ["temperature", "humidity", "humidity_ratio", "light", "co2"]

# Push routes of the two webhook feeds and their feed names.
PUSH_ROUTES = {"/api/moisturemate": "humidity", "/api/carbonsense": "co2"}

# Topic names of the feeds and of the merged output.
TOPICS = {"humidity": "moisturemate", "co2": "carbonsense", "light": "luxmeter",
          "temperature": "smartthermo", "merged": "merged-data"}

FEEDS = ["humidity", "co2", "light", "temperature"]
