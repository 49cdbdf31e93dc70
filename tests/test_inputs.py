"""Extreme numbers and malformed bodies, made up for the tests."""

from pyspark.sql import functions as F

from wattlens.functions.rules import load_decision
from wattlens.operators.quantiles import order_statistics
from wattlens.sources.requests import explode_rooms, parse_requests


def test_confidence_of_extreme_powers(spark):
    powers = [1e10, float("inf"), -1e10, float("-inf"), 5.0]
    df = spark.createDataFrame([(p,) for p in powers], "p double")
    got = [r.d.confidence for r in df.select(load_decision(F.col("p")).alias("d")).collect()]
    assert got == [100, 100, 2**31 - 1, 2**31 - 1, 83]


def test_malformed_bodies_give_no_rooms(spark):
    room = '{"name": "Hall", "power": "1.5"}'
    quoted = '"{\\"name\\": \\"Hall\\", \\"power\\": 2}"'
    bodies = [f'{{"rooms": [{room}]}}', f'{{"rooms": [{room}]}} junk', f'{{"rooms": [{quoted}, null, 3]}}', "{}, {}", "{}"]
    parsed = parse_requests(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, body string"))
    assert [r.valid for r in parsed.orderBy("id").collect()] == [True, False, True, False, True]
    got = [(r.id, r.name, r.power) for r in explode_rooms(parsed, ["id"]).orderBy("id", "position").collect()]
    assert got == [(0, "Hall", 1.5), *[(2, "Unknown", 0.0)] * 3]


def test_quantiles_of_many_ties_collect_only_the_wanted_ranks(spark):
    df = spark.range(200_000).select((F.col("id") % 2).cast("double").alias("x"))
    assert order_statistics(df, "x", [99_999, 100_000]) == {99_999: 0.0, 100_000: 1.0}
