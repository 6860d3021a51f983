"""Small tables built by the tests."""

import datetime as dt

from tierwise import schemas

DAY = dt.date(2026, 1, 5)
LOADED = dt.datetime(2026, 1, 6, 1, 0, 0)


def activity_rows(spark, rows):
    """Rows given as (name, vipId, brandId, copId, actType, count), landed on
    one day; a row may also give statDate and loadTime."""
    full = []
    for r in rows:
        if len(r) == 6:
            r = (*r, DAY, LOADED)
        full.append(r)
    return spark.createDataFrame(full, schemas.ACTIVITY)


def weight_rows(spark, rows):
    """(Id, Subject, Type, Weight) entries."""
    return spark.createDataFrame(rows, schemas.WEIGHT_CONFIG)


STANDARD_WEIGHTS = [
    (1, 2, 1, 0.5), (2, 1, 1, 1.5), (3, 1, 2, 2.25), (5, 3, 1, 0.75), (6, 4, 1, 1.25),
    (7, 4, 2, 0.5), (8, 4, 3, 2.0), (9, 4, 4, 0.25), (10, 4, 5, 3.0),
]
