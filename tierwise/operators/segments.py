"""Overall engagement segments from all four subjects together.

A member's scores become levels, the number of binary digits of each score, so
that a level more means twice the engagement; a subject without a result is at
level 0. There are few combinations of levels however many members there are,
and these are clustered, weighted by their members. Counts are whole numbers,
so the segments do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.subjects import MEMBER_KEYS, SUBJECTS

SEGMENTS = 5
# Levels of scores from 2^19 on are one, which bounds the combinations.
TOP_LEVEL = 20
MAX_ROUNDS = 300

LEVELS = [f"level_{s.label}" for s in SUBJECTS]


def engagement_levels(scores: DataFrame) -> DataFrame:
    """One row per member with their level in each subject."""
    digits = F.when(F.col("fraction") > 0, F.least(F.length(F.bin("fraction")), F.lit(TOP_LEVEL))).otherwise(0)
    return scores.groupBy(*MEMBER_KEYS).agg(*[F.coalesce(F.max(F.when(F.col("classification") == s.code, digits)), F.lit(0)).alias(level) for s, level in zip(SUBJECTS, LEVELS)])


def segment_centres(points: np.ndarray, members: np.ndarray, k: int) -> np.ndarray:
    """Centres of at most ``k`` segments, by ascending mean level. The first
    start is the largest combination, each further one that which adds most to
    the squared error."""
    starts = [int(np.argmax(members))]
    while len(starts) < min(k, len(points)):
        apart = ((points[:, None] - points[starts]) ** 2).sum(2).min(1) * members
        if not apart.max():
            break
        starts.append(int(np.argmax(apart)))
    centres = points[starts].astype(float)
    for _ in range(MAX_ROUNDS):
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        sums = np.array([np.bincount(nearest, members * column, len(centres)) for column in points.T]).T
        held = np.bincount(nearest, members, len(centres))[:, None]
        moved = np.where(held > 0, sums / np.maximum(held, 1), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres[np.lexsort((*centres.T, centres.mean(1)))]


def member_segments(scores: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Members with ``segment``, from 1 (least engaged), and their levels.
    ``scores`` has a row per member and subject; there are fewer segments than
    ``k`` only if there are fewer combinations of levels."""
    levels = engagement_levels(scores)
    # At most (TOP_LEVEL + 1) ** 4 rows.
    found = np.array(levels.groupBy(*LEVELS).agg(F.count("*")).orderBy(*LEVELS).collect(), dtype=np.int64).reshape(-1, len(LEVELS) + 1)
    centres = segment_centres(found[:, :-1], found[:, -1], k) if len(found) else np.zeros((1, len(LEVELS)))
    apart = [F.struct(sum((F.col(level) - float(x)) ** 2 for level, x in zip(LEVELS, centre)).alias("d"), F.lit(i).alias("segment")) for i, centre in enumerate(centres, 1)]
    return levels.select(*MEMBER_KEYS, F.array_min(F.array(*apart))["segment"].alias("segment"), *LEVELS)
