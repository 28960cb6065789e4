"""Route delay-cause mix: late flights only, ties to the earlier cause, no shares without minutes."""

from __future__ import annotations

from skyledger.operators import analytics


def test_cause_mix_edges(spark):
    # Made-up analysis flights: (Route, ArrDel15, carrier, weather, nas, security, late aircraft).
    rows = [
        ("AAA-BBB", 1.0, 10.0, 10.0, None, 0.0, 5.0),
        ("AAA-BBB", 1.0, None, None, 0.0, 0.0, None),
        ("AAA-BBB", 0.0, 500.0, 0.0, 0.0, 0.0, 0.0),
        ("CCC-DDD", 1.0, None, None, None, None, None),
        ("EEE-FFF", None, 3.0, 0.0, 0.0, 0.0, 0.0),
        (None, 1.0, 7.0, 0.0, 0.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(
        rows, "Route string, ArrDel15 double, CarrierDelay double, WeatherDelay double, NASDelay double, "
              "SecurityDelay double, LateAircraftDelay double",
    )
    got = {r.Route: r for r in analytics.route_delay_cause_mix(df).collect()}
    assert set(got) == {"AAA-BBB", "CCC-DDD"}
    a = got["AAA-BBB"]
    assert (a.delayed_flights, a.carrier_minutes, a.weather_minutes, a.cause_minutes) == (2, 10.0, 10.0, 25.0)
    assert a.main_cause == "carrier"
    assert abs(a.late_aircraft_share - 0.2) < 1e-12
    c = got["CCC-DDD"]
    assert (c.delayed_flights, c.cause_minutes, c.main_cause, c.carrier_share) == (1, 0.0, None, None)
