"""The four engagement subjects and how their activity codes are weighted.

A subject is a family of loyalty-programme activity. Each member is scored by
their share of the subject's pooled activity, and the score is then tiered.
The values below fix the business rules of the scoring run.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Subject:
    """One scoring subject.

    code        the subject code, published as ``classification``
    label       a short readable name
    act_types   activity codes that count towards the subject
    scale       the share of the subject total is multiplied by this
    post_weight weight key ``(Subject, Type)`` applied after scaling, if any
    row_weights activity code -> weight key multiplying that code's counts;
                codes not listed use the raw count
    rounded     row values are rounded to 10 decimal places before summing
    csv_name    base name of the member files the run publishes
    """

    code: int
    label: str
    act_types: tuple[int, ...]
    scale: int
    post_weight: tuple[int, int] | None
    row_weights: dict[int, tuple[int, int]] = field(default_factory=dict)
    rounded: bool = False
    csv_name: str = ""

    @property
    def weight_keys(self) -> tuple[tuple[int, int], ...]:
        """Every weight key the subject uses, row weights and post weight."""
        keys = list(self.row_weights.values())
        if self.post_weight is not None:
            keys.append(self.post_weight)
        return tuple(sorted(set(keys)))


# The subjects in the order a run publishes them: vouchers (2), games (4),
# profile completion (3), order reviews and invitations (1).
SUBJECTS: tuple[Subject, ...] = (
    Subject(2, "voucher", (1,), 1_000_000, (2, 1), {}, False, "jifenduiquan"),
    Subject(
        4,
        "game",
        (0, 2, 3, 4, 5, 6),
        10_000_000,
        None,
        {2: (4, 5), 3: (4, 4), 4: (4, 1), 5: (4, 2), 6: (4, 3)},
        False,
        "hudongyouxi",
    ),
    Subject(3, "profile", (7, 8), 1_000_000, (3, 1), {}, False, "wanshanziliao"),
    Subject(1, "review_invite", (9, 11), 10_000_000, None, {9: (1, 1), 11: (1, 2)}, True, "dingdanyaoqing"),
)

SUBJECT_BY_CODE: dict[int, Subject] = {s.code: s for s in SUBJECTS}

# The nine (Subject, Type) weight keys a full run needs.
REQUIRED_WEIGHT_KEYS: tuple[tuple[int, int], ...] = (
    (1, 1), (1, 2), (2, 1), (3, 1), (4, 1), (4, 2), (4, 3), (4, 4), (4, 5),
)

# Activity codes that belong to some subject (code 10 belongs to none).
SCORED_CODES: tuple[int, ...] = tuple(sorted(c for s in SUBJECTS for c in s.act_types))

# Columns that together identify a member. Names are compared exactly, NULL
# matches NULL, so one id under two spellings is two members.
MEMBER_KEYS: tuple[str, ...] = ("name", "vipId", "brandId", "copId")

# Number of clusters and the 1-based ranks of the sorted centre scores that
# become the low and high tier cut points.
K_CLUSTERS = 5
LOW_CUT_RANK = 3
HIGH_CUT_RANK = 5

# Status values of a subject, in the order they are tested.
STATUS_EMPTY = "empty"
STATUS_NULL_WEIGHT = "null_weight"
STATUS_ZERO_TOTAL = "zero_total"
STATUS_TOO_FEW = "too_few_members"
STATUS_OK = "ok"

# Defaults of the published range summary row.
DEFAULT_BRAND_ID = 61
DEFAULT_SHARDING_ID = 47


def code_rules() -> list[tuple[int, int, int | None, int | None, bool]]:
    """One tuple per scored activity code:
    (actType, classification, weight Subject, weight Type, rounded)."""
    rows = []
    for s in SUBJECTS:
        for code in s.act_types:
            key = s.row_weights.get(code)
            rows.append((code, s.code, key[0] if key else None, key[1] if key else None, s.rounded))
    return sorted(rows)
