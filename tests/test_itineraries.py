"""Segments, price history and prices known at search time, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from aerofare.columns import SEGMENT_COLUMNS
from aerofare.operators.history import fare_events, fare_spells, known_at_search
from aerofare.operators.repair import repaired_itineraries
from aerofare.operators.segments import latest_itineraries, unfold_segments, uneven_itineraries
from aerofare.operators.slices import numbered

START = dt.datetime(2026, 3, 1)
SEARCH = "legID string, capturedAt timestamp, totalFare double"
MESSAGE = "updateId long, legID string, op string, totalFare double, seatsRemaining int, capturedAt timestamp, receivedAt timestamp"


def minute(n: int) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def packed(spark, rows):
    """Itineraries with one value for all twelve texts, but for those given by name."""
    names = ("legID", "capturedAt", *SEGMENT_COLUMNS)
    values = [(leg, minute(at), *[special.get(c, text) for c in SEGMENT_COLUMNS]) for leg, at, text, special in rows]
    return spark.createDataFrame(values, ", ".join(f"{n} {'timestamp' if n == 'capturedAt' else 'string'}" for n in names))


def test_segments_of_odd_texts(spark):
    rows = packed(spark, [
        ("two", 1, "old", {}),
        ("two", 2, "7||", {"segmentsDistance": "None||12"}),
        ("two", 2, "7||", {"segmentsDistance": "None||12"}),
        ("empty", 1, "", {}),
        ("uneven", 1, "1||2", {"segmentsCabinCode": "coach"}),
        ("null", 1, "1", {"segmentsAirlineCode": None}),
        ("digits", 1, "12345678901", {"segmentsDurationInSeconds": "60\n", "segmentsDistance": "٣"}),
    ])
    latest = latest_itineraries(rows)
    found = {(r.legID, r.segment): r for r in unfold_segments(latest).collect()}
    assert sorted(found) == [("digits", 1), ("empty", 1), ("two", 1), ("two", 2)]
    first, second = found["two", 1], found["two", 2]
    assert (first.segments, first.cabinCode, first.durationInSeconds, first.distance) == (2, "7", 7, None)
    assert first.departureTime == dt.datetime(1970, 1, 1, 0, 0, 7)
    assert (second.cabinCode, second.durationInSeconds, second.distance, second.arrivalTime) == ("", None, 12, None)
    assert found["empty", 1].airlineName == "" and found["empty", 1].segments == 1
    odd = found["digits", 1]
    assert odd.departureTime is None and odd.durationInSeconds is None and odd.distance is None
    uneven = {r.legID: r.pieceCounts for r in uneven_itineraries(latest).collect()}
    assert set(uneven) == {"uneven", "null"} and sorted(set(uneven["uneven"])) == [1, 2]


def observations(seed: int):
    """Searches and messages in any order: one itinerary holds most of them, fares repeat, some are withdrawn."""
    draw = random.Random(seed)
    searches, messages = [], []
    for i in range(300):
        leg, at = draw.choice(["hot"] * 8 + ["a", "b"]), draw.randrange(250)
        if draw.random() < 0.5:
            searches.append((leg, minute(at), draw.choice([100.0, 100.0, 120.0, None, float("nan")])))
        else:
            op = draw.choice(["U", "U", "U", "D", None, "X"])
            messages.append((i, leg, op, draw.choice([100.0, 120.0, None]) if op != "D" else None, draw.randrange(5), minute(at), minute(at + draw.choice([0, 1, 40]))))
    searches, messages = searches + searches[:20], messages + messages[:20]
    draw.shuffle(searches)
    draw.shuffle(messages)
    # Rows of one search are whole copies, so they carry one fare.
    fares = {(leg, at): fare for leg, at, fare in searches}
    return [(leg, at, fares[leg, at]) for leg, at, _ in searches], messages


def spells_by_hand(searches, messages):
    events = {}
    for leg, at, fare in searches:
        if fare is not None and fare == fare:
            events[leg, at] = (-1, fare)
    for number, leg, op, fare, _, at, _ in messages:
        if op == "D" or (op == "U" and fare is not None):
            events[leg, at] = max(events.get((leg, at), (-2, 0)), (number, fare), key=lambda e: e[0])
    found = []
    for leg in {k[0] for k in events}:
        current, last = None, None
        for at, fare in sorted((at, e[1]) for (own, at), e in events.items() if own == leg):
            if current and fare == current[3]:
                current[4] += 1
                continue
            if current:
                current[2], last = at, current[3]
                found.append(tuple(current))
            current = None if fare is None else [leg, at, None, fare, 1, None if last is None else fare - last]
        if current:
            found.append(tuple(current))
    return sorted(found)


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_spells_equal_a_walk_over_all_events(spark, slices):
    searches, messages = observations(slices)
    events = fare_events(spark.createDataFrame(searches, SEARCH), spark.createDataFrame(messages, MESSAGE))
    assert sorted(map(tuple, fare_spells(events, slices).collect())) == spells_by_hand(searches, messages)


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_known_price_equals_a_search_of_all_messages(spark, slices):
    searches, messages = observations(10 + slices)
    found = known_at_search(spark.createDataFrame(searches, SEARCH), spark.createDataFrame(messages, MESSAGE), slices).collect()
    expected = []
    for leg, at in {s[:2] for s in searches}:
        known = [m for m in messages if m[1] == leg and m[2] in ("U", "D") and m[6] <= at]
        best = max(known, key=lambda m: (m[5], m[0]), default=None)
        expected.append((leg, at, *((best[0], best[2], best[5], best[3], best[4]) if best else (None,) * 5)))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_history_of_empty_tables(spark):
    none = fare_events(spark.createDataFrame([], SEARCH), spark.createDataFrame([], MESSAGE))
    assert fare_spells(none).collect() == []
    assert known_at_search(spark.createDataFrame([], SEARCH), spark.createDataFrame([], MESSAGE)).collect() == []


def test_numbers_follow_the_order_without_gaps(spark):
    rows = spark.range(1000).selectExpr("id", "(id * 7919) % 1000 as place")
    found = {r.place: r.number for r in numbered(rows, ("place",), "number", "rows", slices=6).collect()}
    assert found == {k: k for k in range(1000)}


PACKED = ("segmentsDepartureTimeRaw", "segmentsArrivalTimeRaw", "segmentsDepartureTimeEpochSeconds", "segmentsArrivalTimeEpochSeconds", "segmentsDepartureAirportCode", "segmentsDistance")


def test_trip_facts_come_from_readable_segments_only(spark):
    when = dt.datetime(2026, 2, 1)
    schema = "legID string, capturedAt timestamp, flightDate string, travelDuration string, elapsedDays int, isNonStop boolean, totalTravelDistance int, " + ", ".join(f"{c} string" for c in PACKED)
    two = ("2026-03-05T19:00||2026-03-06T01:00", "2026-03-05T23:00||2026-03-06T04:30", "60||7200", "3660||12660", "QAA||QBB", "100||250")
    cases = {
        # Nothing stated: all five facts are recovered.
        "all": ((None, None, None, None, None, *two), (dt.date(2026, 3, 5), 210.0, 1, False, 350, ["flightDate", "travelDurationMin", "elapsedDays", "isNonStop", "totalTravelDistance"])),
        "same": (("2026-3-5", "PT3H30M", 1, False, 350, *two), (dt.date(2026, 3, 5), 210.0, 1, False, 350, [])),
        # Made-up damage: an impossible day, an empty piece in the middle, signs and words for numbers.
        "damaged": (("2026-03-07", "PT1H", 0, True, 9, "2026-02-30T19:00", "||2026-03-06", "-5", "12", "", "1||||2"), (dt.date(2026, 3, 7), 60.0, 0, True, 9, [])),
        "nulls": ((None, "1H", None, None, None, None, None, None, None, None, None), (None, None, None, None, None, [])),
    }
    rows = [(leg, when, *given) for leg, (given, _) in cases.items()] * 2
    found = {r[0]: tuple(r)[2:] for r in repaired_itineraries(spark.createDataFrame(rows, schema)).collect()}
    assert found == {leg: expected for leg, (_, expected) in cases.items()}
