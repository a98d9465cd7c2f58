"""Column vocabulary of the fare tables and the fare models.

Column names keep the camel case of the raw fare export.
"""

from __future__ import annotations

KEY = ("legID", "capturedAt")
"""One itinerary observation. Rows equal on these columns are whole copies."""

PAIR = ("legID", "searchDate")
"""One itinerary on one search day: the unit of a current fare."""

LABEL = "totalFare"

# The ten model features, in vector slot order.
FEATURES = (
    "flightDayOfYear",
    "elapsedDays",
    "isBasicEconomy",
    "isRefundable",
    "isNonStop",
    "destinationAirportId",
    "seatsRemaining",
    "totalTravelDistance",
    "travelDurationMin",
    "baseFare",
)

CATEGORY_SLOT = FEATURES.index("destinationAirportId")

FLAGS = ("isBasicEconomy", "isRefundable", "isNonStop")
INTEGER_NUMBERS = ("elapsedDays", "seatsRemaining", "totalTravelDistance")
FARES = ("baseFare", "totalFare")

CALENDAR = ("flightDayOfYear", "flightMonth", "flightYear", "SearchDayoftheYear")

CONTINUOUS_FEATURES = (
    "flightDayOfYear",
    "seatsRemaining",
    "totalTravelDistance",
    "travelDurationMin",
    "baseFare",
)

SEGMENT_COLUMNS = (
    "segmentsDepartureTimeEpochSeconds",
    "segmentsDepartureTimeRaw",
    "segmentsArrivalTimeEpochSeconds",
    "segmentsArrivalTimeRaw",
    "segmentsArrivalAirportCode",
    "segmentsDepartureAirportCode",
    "segmentsAirlineName",
    "segmentsAirlineCode",
    "segmentsEquipmentDescription",
    "segmentsDurationInSeconds",
    "segmentsDistance",
    "segmentsCabinCode",
)

# Columns the fare models never read: the identifier, the origin and the segments.
UNUSED_COLUMNS = ("legID", "startingAirport") + SEGMENT_COLUMNS

# Raw columns that the preparation reads.
MODEL_INPUTS = (
    "searchDate",
    "flightDate",
    "destinationAirport",
    "travelDuration",
    "elapsedDays",
    "isBasicEconomy",
    "isRefundable",
    "isNonStop",
    "seatsRemaining",
    "totalTravelDistance",
    "baseFare",
    "totalFare",
)

# Raw itinerary columns in file order.
ITINERARY_COLUMNS = (
    "legID",
    "searchDate",
    "flightDate",
    "startingAirport",
    "destinationAirport",
    "travelDuration",
    "elapsedDays",
    "isBasicEconomy",
    "isRefundable",
    "isNonStop",
    "baseFare",
    "totalFare",
    "seatsRemaining",
    "totalTravelDistance",
) + SEGMENT_COLUMNS + ("capturedAt",)

# Split rule: salted md5 of the itinerary id.
SPLIT_SALT = "42"
FOLD_SALT = "fold"
HOLDOUT_SALT = "tv"
TRAIN_FRACTION = 0.7
NUM_FOLDS = 3

SEED = 42
"""Seed of every model fit and seeded split unless a caller passes another."""
