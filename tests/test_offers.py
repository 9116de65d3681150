"""The best offers against a comparison of every car with every other."""

from __future__ import annotations

import random

from starloom.plans import offers


def test_best_offers_equal_a_comparison_of_all_cars(spark):
    rng = random.Random(8)
    # Most cars are of one model; small ranges of values make ties and equal cars.
    rows = [("csv", i, "Ford", "Focus" if i % 4 else f"Model {i % 3}", rng.randint(2000, 2006),
             rng.randint(1, 40) * 100, rng.randint(0, 30) * 1000) for i in range(900)]
    odd = [("csv", 900, None, "Focus", 2020, 100, 0), ("csv", 901, "Ford", None, 2020, 100, 0),
           ("csv", 902, "Ford", "Focus", 2020, 99, 0), ("csv", 903, "Ford", "Focus", 2020, 500_001, 0),
           ("csv", 904, "Ford", "Focus", None, 100, 0), ("csv", 905, "Ford", "Alone", 1999, 500_000, 10)]
    table = spark.createDataFrame(rows + odd, "source string, id long, manufacturer string, model string, "
                                              "year int, price int, mileage int")

    def beats(a, b):
        return (a[2:4] == b[2:4] and a[4] >= b[4] and a[5] <= b[5] and a[6] <= b[6] and a[4:] != b[4:])

    want = [r for r in rows + odd[-1:] if not any(beats(other, r) for other in rows)]
    assert sorted(map(tuple, offers.best_offers(table).collect())) == sorted(want)
    assert offers.best_offers(table.limit(0)).count() == 0
